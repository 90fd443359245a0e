"""Per-ticker price history over daily closing snapshots.

The input is one row per ticker and day (see ``daily_last_snapshot``), so a
ticker's window holds at most one row per trading day: its size grows with the
length of history, not with how often a ticker is refreshed intraday. Windows are
partitioned by ticker; aggregates use partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _day(d):
    return F.lit(d).cast("date")


def price_day_over_day_change(daily: DataFrame) -> DataFrame:
    """Price change of every ticker against its previous observed day."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = daily.select(
        "ticker", "date", "Cotacao",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("Cotacao").over(w).alias("prev_cotacao"),
    )
    return prev.withColumn(
        "pct_change",
        F.when(F.col("prev_cotacao") != 0, F.col("Cotacao") / F.col("prev_cotacao") - 1),
    )


def price_moving_average(daily: DataFrame, window: int = 20) -> DataFrame:
    """Mean of non-null prices over each ticker's last ``window`` observed days."""
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(window - 1), 0)
    return daily.select(
        "ticker", "date",
        F.avg("Cotacao").over(w).alias("ma"),
        F.count("Cotacao").over(w).cast("int").alias("observations"),
    )


def ticker_period_return(daily: DataFrame, start, end) -> DataFrame:
    """Return between each ticker's first and last priced day within [start, end]."""
    rows = daily.where(
        F.col("date").between(_day(start), _day(end)) & F.col("Cotacao").isNotNull()
    )
    agg = rows.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("Cotacao", "date").alias("first_price"),
        F.max_by("Cotacao", "date").alias("last_price"),
    )
    return agg.withColumn(
        "return",
        F.when(F.col("first_price") != 0, F.col("last_price") / F.col("first_price") - 1),
    )


def max_drawdown_per_ticker(daily: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of each ticker's positive daily price."""
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    priced = daily.where(F.col("Cotacao") > 0).select(
        "ticker", (1 - F.col("Cotacao") / F.max("Cotacao").over(w)).alias("_drawdown")
    )
    return priced.groupBy("ticker").agg(
        F.max("_drawdown").alias("max_drawdown"),
        F.count(F.lit(1)).alias("observations"),
    )


def price_trend_slope(daily: DataFrame, start, end) -> DataFrame:
    """Least-squares fit of log price on days since ``start``, per ticker."""
    pts = daily.where(
        (F.col("Cotacao") > 0) & F.col("date").between(_day(start), _day(end))
    ).select(
        "ticker",
        "date",
        F.datediff("date", _day(start)).cast("double").alias("x"),
        F.ln("Cotacao").alias("y"),
    )
    agg = pts.groupBy("ticker").agg(
        F.count_distinct("date").alias("_dates"),
        F.count(F.lit(1)).alias("observations"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    ).where(F.col("_dates") >= 2)
    slope = F.col("_cxy") / F.col("_vx")
    return agg.select(
        "ticker",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
        "observations",
    )


def weekly_price_summary(daily: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) open, high, low and close per ticker."""
    priced = daily.where(F.col("Cotacao").isNotNull()).withColumn(
        "week_start", F.trunc("date", "week")
    )
    return priced.groupBy("ticker", "week_start").agg(
        F.min_by("Cotacao", "date").alias("open"),
        F.max("Cotacao").alias("high"),
        F.min("Cotacao").alias("low"),
        F.max_by("Cotacao", "date").alias("close"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def forward_filled_price_panel(daily: DataFrame, calendar: DataFrame, start, end) -> DataFrame:
    """Ticker-by-calendar-day prices in [start, end], carrying the last price forward.

    Each priced observation covers the days up to the ticker's next priced day; its
    covered days within the period are generated from that interval (bounded by
    the period length) and matched to calendar days with an equi-join, so no
    ticker-by-day cross product is built.
    """
    lo, hi = _day(start), _day(end)
    w = Window.partitionBy("ticker").orderBy("date")
    obs = daily.where(F.col("Cotacao").isNotNull()).select(
        "ticker", "Cotacao", F.col("date").alias("source_date"),
        F.lead("date").over(w).alias("_next"),
    )
    first_day = F.greatest(F.col("source_date"), lo)
    last_day = F.least(F.coalesce(F.date_sub("_next", 1), hi), hi)
    spans = obs.where(first_day <= last_day).select(
        "ticker", "Cotacao", "source_date",
        F.explode(F.sequence(first_day, last_day)).alias("day"),
    )
    days = calendar.select(F.col("data").cast("date").alias("day")).where(
        F.col("day").between(lo, hi)
    ).distinct()
    return spans.join(days, "day").select("ticker", "day", "Cotacao", "source_date")


def liquid_universe(daily: DataFrame, start, end, min_liquidity: float = 1_000_000) -> DataFrame:
    """Tickers whose every row in [start, end] has Liq2meses of at least the floor."""
    rows = daily.where(F.col("date").between(_day(start), _day(end)))
    ok = F.coalesce(F.col("Liq2meses") >= F.lit(float(min_liquidity)), F.lit(False))
    agg = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days_observed"),
        F.min("Liq2meses").alias("min_liq2meses"),
        F.bool_and(ok).alias("_all_liquid"),
    )
    return agg.where("_all_liquid").drop("_all_liquid")


def split_adjusted_prices(daily: DataFrame) -> DataFrame:
    """Every priced day with the split found on it and the price in today's shares.

    The share count follows from price, price-to-book and equity. A day is a split when the count
    has changed by half or more since the ticker's last usable day and the price has moved against it,
    so that the company's value is about the same. Earlier prices are divided by the
    factors of all later splits, so the newest price never changes.
    """
    past = Window.partitionBy("ticker").orderBy("date")
    usable = (F.col("Cotacao") > 0) & (F.col("PVP") > 0) & (F.col("PatrimLiq") > 0)
    now = F.when(usable, F.struct((F.col("PatrimLiq") * F.col("PVP") / F.col("Cotacao")).alias("shares"), F.col("Cotacao").alias("price")))
    known = daily.where("Cotacao IS NOT NULL").select("ticker", "date", "Cotacao", now.alias("now")).withColumn(
        "before", F.last("now", ignorenulls=True).over(past.rowsBetween(Window.unboundedPreceding, -1)))
    shares, price = F.col("now.shares") / F.col("before.shares"), F.col("now.price") / F.col("before.price")
    split = ((shares >= 1.5) | (shares <= 1 / 1.5)) & (shares * price).between(0.8, 1.25)
    factor = F.when(split & (shares > 1), F.floor(shares + 0.5).cast("double")).when(split, 1 / F.floor(1 / shares + 0.5)).otherwise(1.0)
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    return known.select("ticker", "date", "Cotacao", factor.alias("split_factor")).withColumn(
        "adjusted", F.col("Cotacao") / F.coalesce(F.product("split_factor").over(later), F.lit(1.0)))


def market_index(daily: DataFrame) -> DataFrame:
    """Level of the whole market on every day with rows, weighted by liquidity; the first day is 100.

    Prices and liquidity carry forward until a ticker's next row, so only rows can change the index: a row
    adds its price change, and moves its ticker into or out of the members. Running sums over the days
    replace a panel of all tickers on all days. Weights are summed as decimals, which leaves
    no rounding behind when members go.
    """
    past = Window.partitionBy("ticker").orderBy("date")
    known = daily.select("ticker", "date", *[F.last(c, ignorenulls=True).over(past.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
                                             for c, name in (("Cotacao", "price"), ("Liq2meses", "weight"))])
    steps = known.withColumns({"old_price": F.lag("price").over(past), "old_weight": F.lag("weight").over(past)})

    def member(price: str, weight: str):
        return F.coalesce((F.col(price) > 0) & (F.col(weight) > 0), F.lit(False))

    def weight_of(price: str, weight: str):
        return F.when(member(price, weight), F.col(weight).cast("decimal(28,6)")).otherwise(0)

    was = member("old_price", "old_weight")
    days = steps.groupBy("date").agg(
        F.sum(member("price", "weight").cast("long") - was.cast("long")).alias("joined"),
        F.sum(weight_of("price", "weight") - weight_of("old_price", "old_weight")).alias("gained"),
        F.sum(F.when(was, F.col("old_weight") * (F.col("price") / F.col("old_price") - 1)).otherwise(0.0)).alias("moved"))
    # One row per day is left, so these windows are as long as the history has days.
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select("date", "moved", F.coalesce(F.sum("joined").over(earlier), F.lit(0)).alias("members"),
                         F.sum("gained").over(earlier).cast("double").alias("weight"))
    change = F.when(F.col("members") > 0, 1 + F.col("moved") / F.col("weight")).otherwise(1.0)
    return totals.withColumn("change", change).select(
        "date", "members", (100 * F.product("change").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))).alias("level"))
