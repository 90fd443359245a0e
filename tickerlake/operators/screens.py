"""Screens and rankings over current fundamentals, and approximate volume reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.cross_section import unpivot_metrics
from tickerlake.operators.snapshots import normalized_ticker


def value_screen(current: DataFrame, max_pl: float = 15.0, max_pvp: float = 1.5,
                 min_yield: float = 0.05, min_liquidity: float = 1_000_000) -> DataFrame:
    """Cheap, dividend-paying, liquid tickers; a null in any tested metric fails."""
    pl, pvp = F.col("PL"), F.col("PVP")
    cond = (
        (pl > 0) & (pl <= max_pl) & (pvp > 0) & (pvp <= max_pvp)
        & (F.col("DivYield") >= min_yield) & (F.col("Liq2meses") >= min_liquidity)
    )
    return current.where(F.coalesce(cond, F.lit(False))).select(
        "ticker", "LOADED_DATE", "PL", "PVP", "DivYield", "Liq2meses"
    )


def magic_formula_ranking(current: DataFrame, k: int = 30, min_liquidity: float = 0.0, by: tuple[str, ...] = ()) -> DataFrame:
    """Rank by earnings yield (EV/EBIT ascending) plus return on capital (ROIC
    descending); keep every ticker whose score is at most the k-th smallest.

    With ``by``, each group of those columns is ranked on its own. A group's eligible set is one
    row per ticker (bounded by the listed universe), so its ranks run over a small table.
    """
    group = Window.partitionBy(*by)
    eligible = current.where(
        (F.col("Ev_Ebit") > 0) & F.col("ROIC").isNotNull()
        & F.col("Liq2meses").isNotNull() & (F.col("Liq2meses") >= min_liquidity)
    ).select(*by, "ticker", "Ev_Ebit", "ROIC")
    ranked = eligible.select(
        "*",
        F.rank().over(group.orderBy(F.col("Ev_Ebit").asc())).cast("int").alias("ev_rank"),
        F.rank().over(group.orderBy(F.col("ROIC").desc())).cast("int").alias("roic_rank"),
    ).withColumn("score", (F.col("ev_rank") + F.col("roic_rank")).cast("int"))
    cut = ranked.withColumn("_pos", F.row_number().over(group.orderBy("score", "ticker")))
    kth = F.max(F.when(F.col("_pos") == k, F.col("score"))).over(group)
    return cut.withColumn("_kth", kth).where("_kth IS NULL OR score <= _kth").drop("_pos", "_kth")


def approx_distinct_tickers_per_day(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tickers loaded each day."""
    return snapshots.groupBy("date").agg(
        F.approx_count_distinct("ticker", rsd).alias("tickers")
    )


QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_metric_quantiles_per_day(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily percentiles of every metric (rank error within n / accuracy)."""
    long = unpivot_metrics(daily, ("ticker", "date"))
    agg = long.groupBy("date", "metric").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("_q"),
    )
    names = ("p05", "p25", "p50", "p75", "p95")
    return agg.select("date", "metric", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitter_tickers(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``share`` of the counted snapshot rows.

    Counts are combined map-side per task (partial aggregation), so a dominant
    ticker costs one row per task in the shuffle; the reported counts are exact,
    which is within any approximation bound.
    """
    ticker = normalized_ticker("Papel")
    rows = bronze.select(ticker.alias("ticker")).where(
        F.col("ticker").isNotNull() & (F.col("ticker") != "")
    )
    counts = rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows_est"))
    total = counts.agg(F.sum("rows_est")).scalar()
    return counts.where(F.col("rows_est") >= F.lit(float(share)) * total)
