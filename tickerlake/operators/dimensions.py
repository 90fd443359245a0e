"""Dimension-side reports: segment history, as-of segment, coverage and gaps.

Dimensions are small and fixed; fact-side inputs are aggregated (partially,
map-side) before they meet a dimension, and dimensions are broadcast only after
their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.text import strip_whitespace
from tickerlake.operators.snapshots import epoch_micros


def segment_history_scd2(stocks: DataFrame) -> DataFrame:
    """Validity intervals of each ticker's listing segment (type-2 history).

    A version is valid from its load time to the ticker's next greater distinct
    load time (null for the last); versions sharing a load time share the interval.
    """
    versions = stocks.select("ticker", "cod_listagem", "LOADED_DATE").distinct()
    w = (
        Window.partitionBy("ticker")
        .orderBy(epoch_micros("LOADED_DATE"))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    return versions.select(
        "ticker", "cod_listagem",
        F.col("LOADED_DATE").alias("valid_from"),
        F.min("LOADED_DATE").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def point_in_time_segment(snapshots: DataFrame, stocks: DataFrame) -> DataFrame:
    """Attach to each snapshot the segment valid at its load time (as-of join).

    Versions tied on load time resolve to the greatest segment. The as-of match is
    an equi-join on ticker with a range condition on the version's interval, so a
    ticker that dominates the snapshots is matched map-side against its few
    versions instead of being gathered into one window partition.
    """
    resolved = stocks.groupBy("ticker", "LOADED_DATE").agg(F.max("cod_listagem").alias("cod_listagem"))
    intervals = segment_history_scd2(resolved).select(
        F.col("ticker").alias("_v_ticker"), "cod_listagem",
        F.col("valid_from").alias("segment_since"), "valid_to",
    )
    cond = (
        (F.col("ticker") == F.col("_v_ticker"))
        & (F.col("segment_since") <= F.col("LOADED_DATE"))
        & (F.col("valid_to").isNull() | (F.col("LOADED_DATE") < F.col("valid_to")))
    )
    joined = snapshots.select("ticker", "LOADED_DATE", "Cotacao").join(
        intervals, cond, "left"
    )
    return joined.select("ticker", "LOADED_DATE", "Cotacao", "cod_listagem", "segment_since")


def issuer_groups(companies: DataFrame) -> DataFrame:
    """Share classes grouped by the four-letter root of the normalised ticker."""
    norm = F.upper(strip_whitespace("ticker"))
    rows = companies.where(F.col("ticker").isNotNull()).select(
        norm.alias("_ticker"), "pk_empresas", "cod_listagem"
    ).withColumn("root", F.substring("_ticker", 1, 4))
    return rows.groupBy("root").agg(
        F.array_sort(F.collect_set("_ticker")).alias("tickers"),
        F.count_distinct("pk_empresas").alias("companies"),
        F.array_sort(F.collect_set("cod_listagem")).alias("segments"),
    )


def dimension_fanout_report(bronze: DataFrame, companies: DataFrame, stocks: DataFrame) -> DataFrame:
    """Tickers with repeated dimension rows, and the bronze rows they would multiply."""
    e = companies.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("empresas_rows")
    )
    s = stocks.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("stocks_rows")
    )
    fanout = (
        e.join(s, "ticker", "full")
        .na.fill(0, ["empresas_rows", "stocks_rows"])
        .where((F.col("empresas_rows") > 1) | (F.col("stocks_rows") > 1))
    )
    counts = bronze.where(F.col("Papel").isNotNull()).groupBy(F.col("Papel").alias("ticker")).agg(
        F.count(F.lit(1)).alias("bronze_rows")
    )
    return fanout.join(counts, "ticker", "left").na.fill(0, ["bronze_rows"]).select(
        "ticker", "empresas_rows", "stocks_rows", "bronze_rows"
    )


def stale_tickers(snapshots: DataFrame, companies: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Listed tickers with no load on or before ``as_of`` in the last ``days`` days."""
    as_of_day = F.lit(as_of).cast("date")
    candidates = companies.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    last = snapshots.where(F.col("date") <= as_of_day).groupBy("ticker").agg(
        F.max("LOADED_DATE").alias("last_load")
    )
    joined = candidates.join(last, "ticker", "left").withColumn(
        "days_since", F.datediff(as_of_day, F.to_date("last_load")).cast("int")
    )
    return joined.where(F.col("last_load").isNull() | (F.col("days_since") > days)).select(
        "ticker", "last_load", "days_since"
    )


def ticker_coverage_per_day(snapshots: DataFrame, companies: DataFrame) -> DataFrame:
    """Per day: tickers seen, how many are listed companies, and the share covered."""
    listed = companies.where(F.col("ticker").isNotNull()).select(
        F.col("ticker").alias("_dim_ticker")
    ).distinct()
    n_listed = listed.agg(F.count(F.lit(1)).alias("listed")).scalar()
    seen = snapshots.select("date", "ticker").distinct()
    flagged = seen.join(listed, seen["ticker"] == F.col("_dim_ticker"), "left")
    agg = flagged.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers_seen"),
        F.count("_dim_ticker").alias("known"),
    )
    return agg.select(
        "date", "tickers_seen", "known", n_listed.alias("listed"),
        F.try_divide(F.col("known"), n_listed).alias("coverage"),
    )


def listing_changes(snapshots: DataFrame) -> DataFrame:
    """Tickers added or removed between consecutive observed days.

    The list of observed days is tiny (one row per day); both directions are
    anti-joins of (day, ticker) pairs against the neighbouring day's pairs.
    """
    pairs = snapshots.select("date", "ticker").distinct()
    days = pairs.select("date").distinct()
    order = Window.orderBy("date")
    links = days.select(
        "date", F.lag("date").over(order).alias("prev_date"), F.lead("date").over(order).alias("next_date")
    )
    with_links = pairs.join(links, "date")
    prev_pairs = pairs.select(F.col("date").alias("_d"), F.col("ticker").alias("_t"))
    added = with_links.where(F.col("prev_date").isNotNull()).join(
        prev_pairs,
        (F.col("prev_date") == F.col("_d")) & (F.col("ticker") == F.col("_t")),
        "left_anti",
    ).select("date", "ticker", F.lit("added").alias("change"))
    removed = with_links.where(F.col("next_date").isNotNull()).join(
        prev_pairs,
        (F.col("next_date") == F.col("_d")) & (F.col("ticker") == F.col("_t")),
        "left_anti",
    ).select(F.col("next_date").alias("date"), "ticker", F.lit("removed").alias("change"))
    return added.unionByName(removed)


def calendar_gap_report(bronze: DataFrame, calendar: DataFrame) -> DataFrame:
    """Load days missing from the calendar, with their bronze row counts."""
    per_day = bronze.where(F.col("LOADED_DATE").isNotNull()).groupBy(
        F.to_date("LOADED_DATE").alias("date")
    ).agg(F.count(F.lit(1)).alias("rows"))
    days = calendar.select(F.col("data").cast("date").alias("date"))
    return per_day.join(days, "date", "left_anti")


def unmatched_tickers_report(bronze: DataFrame, companies: DataFrame) -> DataFrame:
    """Snapshot tickers (exact text, null as one group) that match no company."""
    per_ticker = bronze.groupBy("Papel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("LOADED_DATE").alias("first_load"),
        F.max("LOADED_DATE").alias("last_load"),
    )
    dim = companies.where(F.col("ticker").isNotNull()).select(F.col("ticker").alias("_dim_ticker")).distinct()
    return per_ticker.join(
        dim, per_ticker["Papel"] == F.col("_dim_ticker"), "left_anti"
    )
