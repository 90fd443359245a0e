"""Monthly tests of how well fundamentals picked the stocks that then rose.

A period runs from the first loaded day of a month to that of the next month with rows. The snapshots of
all period starts are taken in one pass over the history: each row belongs to the first period day on or
after it, the newest row per ticker and period day is kept (combined before the shuffle), and it
carries forward to later period days until the ticker has a newer one. So there is one row per ticker
and month, whatever the number of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.screens import magic_formula_ranking
from tickerlake.schema import METRICS


def _period_days(daily: DataFrame) -> DataFrame:
    """``(month, first_day, number, next_day)``: one row per month with rows, numbered from 1."""
    in_time = Window.orderBy("month")
    return daily.groupBy(F.trunc("date", "month").alias("month")).agg(F.min("date").alias("first_day")).select(
        "month", "first_day", F.row_number().over(in_time).alias("number"), F.lead("first_day").over(in_time).alias("next_day"))


def period_snapshots(daily: DataFrame, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """``(period_start, period_end, ticker, <metrics>, return)`` for every period and ticker seen by its start.

    ``return`` compares the newest prices known at both ends and is null unless the first is above 0.
    The newest month starts no period, so a history within one month gives no rows.
    """
    days = _period_days(daily)
    number = F.when(F.col("date") == F.col("first_day"), F.col("number")).otherwise(F.col("number") + 1)
    newest = daily.withColumn("month", F.trunc("date", "month")).join(days, "month").groupBy("ticker", number.alias("known")).agg(
        F.max_by(F.struct(*metrics), "date").alias("snapshot"),
        F.max_by("Cotacao", F.when(F.col("Cotacao").isNotNull(), F.col("date"))).alias("price"))
    history = Window.partitionBy("ticker").orderBy("known")
    last = days.agg(F.max("number").alias("last"))
    carried = newest.select(
        "ticker", "known", "snapshot", F.last("price", ignorenulls=True).over(history).alias("price"),
        (F.lead("known").over(history) - 1).alias("until")).join(F.broadcast(last)).where("known <= last")
    held = carried.select("ticker", "snapshot", "price", F.explode(
        F.sequence("known", F.least(F.coalesce("until", "last"), "last"))).alias("number"))
    change = F.lead("price").over(Window.partitionBy("ticker").orderBy("number")) / F.col("price") - 1
    priced = held.withColumn("return", F.when(F.col("price") > 0, change))
    return priced.join(days.where("next_day IS NOT NULL"), "number").select(
        F.col("first_day").alias("period_start"), F.col("next_day").alias("period_end"), "ticker", "snapshot.*", "return")


def backtest_magic_formula(daily: DataFrame, k: int = 30, min_liquidity: float = 0.0) -> DataFrame:
    """``(period_start, period_end, holdings, period_return, market_return, value)`` of a portfolio renewed monthly.

    It holds equal parts of the tickers that :func:`magic_formula_ranking` picks at the period's start.
    Picks without a return are left out; a mean over nothing is 0. ``value`` is what one unit has
    grown to by the period's end.
    """
    # One row per ticker and month; computed once for the ranking and for the returns.
    panel = period_snapshots(daily, ("Ev_Ebit", "ROIC", "Liq2meses")).checkpoint()
    picks = magic_formula_ranking(panel, k, min_liquidity, by=("period_start",)).select("period_start", "ticker", F.lit(True).alias("picked"))
    own = F.when(F.col("picked"), F.col("return"))
    periods = panel.select("period_start", "period_end", "ticker", "return").join(picks, ["period_start", "ticker"], "left").groupBy(
        "period_start", "period_end").agg(
        F.count(own).alias("holdings"), F.coalesce(F.avg(own), F.lit(0.0)).alias("period_return"),
        F.coalesce(F.avg("return"), F.lit(0.0)).alias("market_return"))
    # One row per month is left, so this window is as long as the history has months.
    so_far = Window.orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    return periods.withColumn("value", F.product(1 + F.col("period_return")).over(so_far))


def metric_predictive_power(daily: DataFrame) -> DataFrame:
    """``(period_start, metric, n, rank_corr)``: Spearman correlation of each metric with the return that follows.

    Equal values share their mean rank. ``rank_corr`` is null for fewer than three tickers, or when
    all metrics or all returns are equal. Ranks are doubled and centred, which keeps all sums whole numbers.
    """
    returns = period_snapshots(daily).withColumn("return", F.round("return", 9))
    long = returns.unpivot(["period_start", "return"], list(METRICS), "metric", "value")
    known = F.col("value").isNotNull() & F.col("return").isNotNull()
    group = ("period_start", "metric", "known")
    size = F.count("*").over(Window.partitionBy(*group))

    def centred_rank(column: str):
        """Twice the distance of the value's mean rank from the mean of all ranks."""
        first = F.rank().over(Window.partitionBy(*group).orderBy(column))
        return 2 * first + F.count("*").over(Window.partitionBy(*group, column)) - 2 - size

    ranked = long.withColumn("known", known).select(*group, centred_rank("value").alias("x"), centred_rank("return").alias("y"))

    def summed(product):
        return F.coalesce(F.sum(F.when(F.col("known"), product)), F.lit(0)).cast("double")

    x, y = F.col("x"), F.col("y")
    sums = ranked.groupBy("period_start", "metric").agg(
        F.count_if("known").alias("n"), summed(x * y).alias("xy"), summed(x * x).alias("xx"), summed(y * y).alias("yy"))
    return sums.select("period_start", "metric", "n", F.when(
        (F.col("n") >= 3) & (F.col("xx") > 0) & (F.col("yy") > 0),
        F.round(F.col("xy") / (F.sqrt("xx") * F.sqrt("yy")), 6)).alias("rank_corr"))
