"""Partitioning helpers for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def spread_over_slots(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's task slots when ``df`` has fewer partitions.

    Parsing text cells is CPU-bound per row; an input stored as a few large files
    would otherwise be parsed by a few tasks. Inputs already split into at least
    as many partitions as slots (the normal case for large tables) are returned
    unchanged, so no shuffle is added at scale. Rows are placed by a hash of their
    values, which needs no sort and gives the same placement when a lost
    partition is recomputed.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    keys = [F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    return df.repartition(slots, *keys) if keys else df.repartition(slots)
