"""Typed snapshot views: clean rows, the latest per ticker, per day, or as of a day.

"Latest" picks, per group, the row with the greatest ``LOADED_DATE``; rows tied on
it resolve to the first by the 20 metrics ascending, nulls first. The pick is an
aggregate (``min`` over an ordering struct), not a window: Spark combines it
map-side before the shuffle, so a ticker that holds a large share of all rows is
reduced to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.text import strip_whitespace
from tickerlake.operators.partitioning import spread_over_slots
from tickerlake.operators.typing import typed_metrics
from tickerlake.schema import METRICS, SNAPSHOT_COLUMNS


def normalized_ticker(c="Papel") -> Column:
    """Ticker with surrounding white space removed and letters upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(strip_whitespace(col))


def clean_snapshots(bronze: DataFrame) -> DataFrame:
    """Typed, deduplicated snapshots keyed by normalised ticker (no company join).

    Rows without a ticker or load time are dropped; malformed metric text is null.
    """
    typed = spread_over_slots(bronze).select(
        normalized_ticker("Papel").alias("ticker"),
        F.col("LOADED_DATE"),
        F.to_date("LOADED_DATE").alias("date"),
        *[v.alias(k) for k, v in typed_metrics().items()],
    )
    return (
        typed.where(
            F.col("ticker").isNotNull() & (F.col("ticker") != "") & F.col("LOADED_DATE").isNotNull()
        )
        .select(*SNAPSHOT_COLUMNS)
        .distinct()
    )


def epoch_micros(c) -> Column:
    """Microseconds of a naive timestamp since 1970-01-01, independent of time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def _pick_key() -> Column:
    # Newest load first, then metrics ascending with nulls first (struct order).
    return F.struct(
        (-epoch_micros("LOADED_DATE")).alias("_newest_first"),
        *[F.col(m) for m in METRICS],
        F.col("LOADED_DATE"),
        F.col("date"),
    )


def pick_latest(snapshots: DataFrame, keys) -> DataFrame:
    """One snapshot per ``keys``: greatest LOADED_DATE, ties by metrics ascending."""
    keys = list(keys)
    picked = snapshots.groupBy(*keys).agg(F.min(_pick_key()).alias("_pick"))
    rest = [c for c in SNAPSHOT_COLUMNS if c not in keys]
    return picked.select(*keys, *[F.col("_pick")[c].alias(c) for c in rest]).select(*SNAPSHOT_COLUMNS)


def latest_snapshot_per_ticker(snapshots: DataFrame) -> DataFrame:
    """Current fundamentals: each ticker's newest snapshot."""
    return pick_latest(snapshots, ["ticker"])


def daily_last_snapshot(snapshots: DataFrame) -> DataFrame:
    """Daily closing fundamentals: one row per ticker and day, the day's last load."""
    return pick_latest(snapshots, ["ticker", "date"])


def snapshot_asof_day(snapshots: DataFrame, day) -> DataFrame:
    """Each ticker's newest snapshot dated on or before ``day``."""
    return pick_latest(snapshots.where(F.col("date") <= F.lit(day).cast("date")), ["ticker"])
