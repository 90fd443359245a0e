"""Places of rows in a sorted order, counted without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.tables import Scratch

PARTITION_BIT = 33


def numbered(table: DataFrame, within: str, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """``table`` with ``at``, the row's place (from 0) among those with the same ``within``,
    and ``total``, their number.

    Rows are dealt out by range, so a value of ``within`` that most rows share is still spread
    over many tasks. Each task numbers its own rows; the counts of earlier tasks are added.
    Rows equal in all of ``order`` come in any order. The sorted rows are stored in
    ``scratch`` under ``name``. Null is a value like any other.
    """
    ordered = scratch.store(name, table.repartitionByRange(within, *order).sortWithinPartitions(within, *order)
                            .withColumn("line", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("line", PARTITION_BIT))
    counts = ordered.groupBy(within, "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    every = Window.partitionBy(within)
    earlier = F.sum("n").over(every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(F.col(within).alias("same"), F.col("part").alias("same_part"), F.col("first") - F.coalesce(earlier, F.lit(0)),
                           F.sum("n").over(every)).toDF("same", "same_part", "shift", "total")
    met = (F.col("part") == F.col("same_part")) & F.col(within).eqNullSafe(F.col("same"))
    return ordered.join(starts, met).withColumn("at", F.col("line") - F.col("shift")).drop(
        "line", "part", "same", "same_part", "shift")
