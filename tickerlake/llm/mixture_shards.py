"""Shards that each hold the corpus mixture.

Rows are shuffled by a seeded hash and ranked within their stratum (such as the
source). A row's fractional rank, its rank divided by its stratum's size, spreads
every stratum evenly over 0 to 1; cutting the rows in that order into equal runs
gives shards with the same mixture and row counts at most one apart.

Exact ranks need no task that holds a whole stratum: the hash range is cut into
fixed buckets, bucket counts give each bucket's first rank, and rows are numbered
within their bucket only. The same is done for the global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from tickerlake.llm.text import packed, unpacked

# Rows are numbered inside one of 2**RANK_BITS hash buckets of their stratum.
RANK_BITS = 12


def _starts(counts: DataFrame, order: str, *within: str) -> DataFrame:
    """Adds ``first``, the number of rows in earlier buckets, and ``total``."""
    every = Window.partitionBy(*within)
    before = every.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *within, order,
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"),
        F.sum("count").over(every).alias("total"),
    )


def _attach(rows: DataFrame, starts: DataFrame, *keys: str) -> DataFrame:
    """Joins bucket starts to rows; null strata match each other."""
    starts = starts.select(*[F.col(k).alias(f"start_{k}") for k in keys], "first", "total")
    same = [F.col(k).eqNullSafe(F.col(f"start_{k}")) for k in keys]
    return rows.join(starts, same).drop(*[f"start_{k}" for k in keys])


def mixture_shards(rows: DataFrame, stratum: str, shards: int = 8, seed: int = 17) -> DataFrame:
    """All rows with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in its shard).

    ``stratum`` names the column whose mixture every shard keeps; null is a stratum
    of its own. The order depends on the seed and on the rows' values alone, so a
    lost partition is recomputed alike; rows equal in every column are
    interchangeable. Input columns named ``shard`` or ``slot`` are replaced. An empty
    table gives an empty result; with fewer rows than shards some shards are empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    hashable = [F.col(f"`{f.name}`") for f in rows.schema.fields
                if not isinstance(f.dataType, (MapType, VariantType))]
    drawn = packed(rows, F.col(f"`{stratum}`").alias("stratum"),
                   F.xxhash64(F.lit(seed), *hashable).alias("draw"))
    drawn = drawn.withColumn("bucket", F.shiftright("draw", 64 - RANK_BITS))

    starts = _starts(drawn.groupBy("stratum", "bucket").count(), "bucket", "stratum")
    in_bucket = Window.partitionBy("stratum", "bucket").orderBy("draw")
    ranked = _attach(drawn, starts, "stratum", "bucket").select(
        "row", "stratum", "draw",
        _fraction(F.col("first") + F.row_number().over(in_bucket) - 1, F.col("total")).alias("fraction"),
    ).withColumn("slice", F.floor(F.col("fraction") * 2**RANK_BITS))

    starts = _starts(ranked.groupBy("slice").count(), "slice")
    in_slice = Window.partitionBy("slice").orderBy("fraction", "stratum", "draw")
    placed = _attach(ranked, starts, "slice").withColumn(
        "place", F.col("first") + F.row_number().over(in_slice) - 1)
    shard = F.expr(f"place * {shards} div total")
    first_place = F.expr(f"((place * {shards} div total) * total + {shards - 1}) div {shards}")
    return unpacked(placed, rows.columns, shard=shard.cast("int"), slot=F.col("place") - first_place)


def _fraction(rank: Column, size: Column) -> Column:
    """Middle of the row's share of its stratum, between 0 and 1."""
    return (rank + F.lit(0.5)) / size
