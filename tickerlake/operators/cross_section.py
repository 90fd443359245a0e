"""Cross-sectional statistics: per day (or over current tickers) across tickers.

A day's cross-section holds one row per ticker seen that day, so it is bounded by
the number of listed tickers. Per-day statistics are computed with grouped
aggregates (partial aggregation before the shuffle) and attached back with a
size-checked broadcast of the small per-day table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.schema import METRICS


def unpivot_metrics(snapshots: DataFrame, ids=("ticker", "LOADED_DATE")) -> DataFrame:
    """Long form: one row per input row and non-null metric (``metric``, ``value``)."""
    return snapshots.unpivot(list(ids), list(METRICS), "metric", "value").where(
        F.col("value").isNotNull()
    )


def metric_percentile_ranks(daily: DataFrame, metrics=("PL", "ROE", "DivYield")) -> DataFrame:
    """Daily percentile rank of each ticker on the given metrics (nulls stay null)."""
    by_day = Window.partitionBy("date")
    cols = []
    for m in metrics:
        ordered = by_day.orderBy(F.col(m).asc_nulls_last())
        n = F.count(m).over(by_day)
        rank = F.rank().over(ordered)
        pr = F.when(n == 1, F.lit(0.0)).otherwise((rank - 1) / (n - 1))
        cols.append(F.when(F.col(m).isNotNull(), pr).cast("double").alias(f"pr_{m}"))
    return daily.select("ticker", "date", *cols)


def metric_outliers_per_day(daily: DataFrame, z: float = 3.0) -> DataFrame:
    """Values more than ``z`` population standard deviations from the day's mean."""
    long = unpivot_metrics(daily, ("ticker", "date"))
    stats = long.groupBy("date", "metric").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd")
    ).where(F.col("_sd") > 0)
    joined = long.join(stats, ["date", "metric"])
    zscore = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return joined.where(F.abs(F.col("value") - F.col("_mean")) > F.lit(float(z)) * F.col("_sd")).select(
        "date", "ticker", "metric", "value", zscore.alias("zscore")
    )


def exact_median(c: str) -> Column:
    """Median of non-null values: the middle one, or the mean of the two middle ones."""
    return F.median(c)


def impute_missing_metrics(daily: DataFrame) -> DataFrame:
    """Fill each null metric with that day's cross-sectional median."""
    fills = daily.groupBy("date").agg(*[exact_median(m).alias(f"_fill_{m}") for m in METRICS])
    joined = daily.join(fills, "date", "left")
    replaced = [
        (F.col(m).isNull() & F.col(f"_fill_{m}").isNotNull()).cast("int") for m in METRICS
    ]
    imputed = replaced[0]
    for r in replaced[1:]:
        imputed = imputed + r
    return joined.select(
        "ticker", "date",
        *[F.coalesce(F.col(m), F.col(f"_fill_{m}")).alias(m) for m in METRICS],
        imputed.cast("int").alias("imputed"),
    )


def segment_daily_medians(daily: DataFrame, companies: DataFrame) -> DataFrame:
    """Per listing segment and day: joined tickers and median PL, PVP, DivYield, ROE."""
    dim = companies.select(F.col("ticker").alias("_dim_ticker"), "cod_listagem")
    joined = daily.join(dim, daily["ticker"] == F.col("_dim_ticker"))
    return joined.groupBy("cod_listagem", "date").agg(
        F.count(F.lit(1)).alias("tickers"),
        *[exact_median(m).alias(f"median_{m}") for m in ("PL", "PVP", "DivYield", "ROE")],
    )


PL_BANDS = (("0-5", 0, 5), ("5-10", 5, 10), ("10-15", 10, 15), ("15-20", 15, 20))


def valuation_histogram(daily: DataFrame) -> DataFrame:
    """Daily count of tickers per price-to-earnings band."""
    pl = F.col("PL")
    band = F.when(pl.isNull(), F.lit("missing")).when(pl < 0, F.lit("negative"))
    for name, lo, hi in PL_BANDS:
        band = band.when((pl >= lo) & (pl < hi), F.lit(name))
    band = band.otherwise(F.lit("20+"))
    return daily.groupBy("date", band.alias("band")).agg(F.count(F.lit(1)).alias("tickers"))


def top_dividend_yield_per_day(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day, tickers ranked by dividend yield (ties share a rank), rank <= k."""
    w = Window.partitionBy("date").orderBy(F.col("DivYield").desc())
    ranked = daily.where(F.col("DivYield").isNotNull()).select(
        "date", "ticker", "DivYield", F.rank().over(w).cast("int").alias("rank")
    )
    return ranked.where(F.col("rank") <= k)


def metric_correlations(current: DataFrame) -> DataFrame:
    """Pearson correlation of every metric pair over rows where both are non-null.

    The current snapshot (one row per ticker) is unpivoted to ``ticker, metric,
    value`` and joined to itself on ticker, so each ticker contributes one record
    per pair of its non-null metrics (at most 190). One grouped aggregate per pair
    then computes count, correlation and both variances with partial aggregation.
    """
    order = F.array(*[F.lit(m) for m in METRICS])
    long = unpivot_metrics(current, ("ticker",)).withColumn(
        "_idx", F.array_position(order, F.col("metric"))
    )
    a = long.select("ticker", F.col("metric").alias("metric_a"), F.col("_idx").alias("_ia"),
                    F.col("value").alias("a"))
    b = long.select(F.col("ticker").alias("_tb"), F.col("metric").alias("metric_b"),
                    F.col("_idx").alias("_ib"), F.col("value").alias("b"))
    paired = a.join(b, (F.col("ticker") == F.col("_tb")) & (F.col("_ia") < F.col("_ib")))
    stats = paired.groupBy("metric_a", "metric_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("a", "b").alias("_cab"),
        F.var_pop("a").alias("_va"),
        F.var_pop("b").alias("_vb"),
    )
    pairs = [(x, y) for i, x in enumerate(METRICS) for y in METRICS[i + 1:]]
    names = current.sparkSession.createDataFrame(pairs, "metric_a string, metric_b string")
    joined = names.join(stats, ["metric_a", "metric_b"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    valid = (n >= 3) & (F.col("_va") > 0) & (F.col("_vb") > 0)
    return joined.select("metric_a", "metric_b", n.alias("n"), F.when(valid, F.col("_cab") / F.sqrt(F.col("_va")) / F.sqrt(F.col("_vb"))).alias("corr"))
