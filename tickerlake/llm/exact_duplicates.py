"""Exact duplicates: texts that are equal apart from white space.

Every partition of the input gives a sorted run: one entry for each of its texts, known by
its digest, with the row to keep and the number of copies. Runs are merged as a tree. In
each round neighbouring partitions exchange their runs and every group of ``fan_in`` runs
becomes one, again with one entry per text, until a single run is left. That run is spread over the
cluster by digest, so no task ever holds it whole.

A text that makes up a third of the corpus is therefore one entry per partition from the start,
and never lands in one task. On the way back each row looks the text up in its own partition's run,
so the copies of such a text stay spread as they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import Scratch
from tickerlake.llm.text import SPACE_CLASS

# Entries are equal if the digests and the lengths of their texts are.
TEXT = ("digest", "size")
# A row's line number holds the partition it was read in above this bit.
PARTITION_BIT = 33


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE_CLASS}]+", "")


def merge_runs(runs: DataFrame, count: int, fan_in: int) -> DataFrame:
    """One run from ``count`` sorted runs ``(run, digest, size, best, copies)``.

    Every level keeps the best row of each text, so a merged run is right by itself.
    """
    while count > 1:
        exchanged = runs.withColumn("run", F.expr(f"run div {fan_in}"))
        runs = exchanged.groupBy("run", *TEXT).agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        count = -(-count // fan_in)
    return runs.drop("run")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", fan_in: int = 16) -> DataFrame:
    """``(key, keep_id, group_size, kept, text_sha256)`` for every row.

    Of equal texts the row with the most characters (white space included) is kept, then the
    one with the smallest key, then any one of the rows that repeat it. Null, empty and blank
    texts are equal to each other. ``text_sha256`` is the digest of the text without
    white space. An empty table gives an empty result; other input columns are left out.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    scratch = Scratch(docs.sparkSession, "exact_duplicates")
    bare = docs.select(F.col(f"`{key}`").alias("id"), F.coalesce(F.char_length(f"`{text}`"), F.lit(0)).alias("chars"),
                       without_spaces(F.col(f"`{text}`")).alias("bare"))
    rows = scratch.store("rows", bare.select(
        "id", "chars", F.monotonically_increasing_id().alias("line"),
        F.unhex(F.sha2("bare", 256)).alias("digest"), F.octet_length("bare").alias("size")))
    rows = rows.withColumn("run", F.shiftright("line", PARTITION_BIT))

    best = F.struct((-F.col("chars")).alias("order"), "id", "line")
    runs = rows.groupBy("run", *TEXT).agg(F.min(best).alias("best"), F.count("*").alias("copies"))
    last = rows.agg(F.max("run")).first()[0]
    merged = merge_runs(runs, (last or 0) + 1, fan_in).where("copies > 1")
    repeated = runs.select("run", *TEXT).join(merged, [*TEXT])
    return rows.join(repeated, ["run", *TEXT], "left").select(
        F.col("id").alias(key),
        F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("line") == F.col("best.line"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
