"""Data-quality reports over the snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.numbers import MALFORMED, MISSING, cell_state
from tickerlake.operators.partitioning import spread_over_slots
from tickerlake.schema import METRICS, PERCENT_METRICS


def metric_quality_report(bronze: DataFrame) -> DataFrame:
    """Per load day (null is its own day) and metric: cells, missing, malformed, parsed.

    One grouped aggregate per day sums the cell states of all 20 metrics (partial
    aggregation), and the per-day totals are then unfolded into one row per metric.
    """
    states = {m: cell_state(m, m in PERCENT_METRICS) for m in METRICS}
    per_day = spread_over_slots(bronze).groupBy(F.to_date("LOADED_DATE").alias("date")).agg(
        F.count(F.lit(1)).alias("cells"),
        *[F.sum((s == MISSING).cast("long")).alias(f"_miss_{m}") for m, s in states.items()],
        *[F.sum((s == MALFORMED).cast("long")).alias(f"_bad_{m}") for m, s in states.items()],
    )
    rows = F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            F.col("cells").alias("cells"),
            F.col(f"_miss_{m}").alias("missing"),
            F.col(f"_bad_{m}").alias("malformed"),
            (F.col("cells") - F.col(f"_miss_{m}") - F.col(f"_bad_{m}")).alias("parsed"),
        )
        for m in METRICS
    ])
    return per_day.select("date", F.inline(rows))


def intraday_revisions(snapshots: DataFrame) -> DataFrame:
    """Tickers loaded more than once in a day, with the metrics that changed.

    A metric changed when it has two distinct non-null values that day, that is
    when its least and greatest values differ, so no distinct counts are needed.
    """
    per_day = snapshots.groupBy("ticker", "date").agg(
        F.count_distinct("LOADED_DATE").alias("loads"),
        F.min("LOADED_DATE").alias("first_load"),
        F.max("LOADED_DATE").alias("last_load"),
        *[(F.min(m) < F.max(m)).alias(f"_chg_{m}") for m in METRICS],
    ).where(F.col("loads") >= 2)
    flags = F.array(*[F.when(F.col(f"_chg_{m}"), F.lit(m)) for m in METRICS])
    return per_day.select(
        "ticker", "date", "loads", "first_load", "last_load",
        F.filter(flags, lambda x: x.isNotNull()).alias("changed_metrics"),
    )
