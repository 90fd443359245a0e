"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import brief_shuffles


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Points every node's neighbours at the smallest one.

    ``links`` has ``a > b``. A large-star step moves the larger neighbours of each node,
    a small-star step the smaller ones and the node itself.
    """
    if large:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = links.join(lowest, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its
    smallest node. Takes a logarithmic number of steps, each cut off by a checkpoint.
    """
    with brief_shuffles(links.sparkSession):
        links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
        state = None
        while True:
            links = _star(_star(links, large=True), large=False).checkpoint()
            now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if now == state:
                break
            state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
