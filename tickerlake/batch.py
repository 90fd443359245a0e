"""Batch jobs over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding the input tables
(``<folder>/<table>.parquet``), runs one job over the whole tables and returns its
result as a DataFrame. Jobs that publish tables (silver, quarantines, exports, the
lake) write them under a fresh folder in the shared checkpoint folder and return
the result read back from what was written, which also cuts the lineage.

Parameters a job needs besides its tables have defaults here; the defaults that
depend on the data (such as "the newest landed day") are computed from the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import (
    backtest,
    cross_section,
    dimensions,
    extraction,
    incremental,
    peers,
    quality,
    screens,
    snapshots,
    star,
    timeseries,
    typing,
    warehouse,
)
from tickerlake.plans import daily, layers, repair
from tickerlake.schema import EXPORT_PREFIX, SILVER_COLUMNS
from tickerlake.sinks import files as sinks
from tickerlake.sources import exports as export_source
from tickerlake.sources.files import read_table
from tickerlake.sources import pages as page_source
from tickerlake.streaming import jobs as streams
from tickerlake.workspace import run_folder

# Curation time stamped on silver rows when the caller gives none.
DEFAULT_CURATED_AT = "2025-01-01 00:00:00"


# ---------------------------------------------------------------- ingestion


def land_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded page snapshot; undecodable pages are quarantined with a reason."""
    out = run_folder(spark, "land_pages")
    pages, quarantine = page_source.land_pages(read_table(spark, tables_dir, "landed_pages"))
    sinks.write_page_snapshot(pages, f"{out}/pages")
    sinks.write_table(quarantine, f"{out}/pages_quarantine")
    return spark.read.parquet(f"{out}/pages")


def _bronze_from_pages(spark: SparkSession, landed: DataFrame, out: str) -> DataFrame:
    bronze, raw, rejected = layers.landed_to_bronze(landed, materialize=lambda df: df.checkpoint())
    raw_cols = [F.col(f"`{c}`") for c in raw.columns if c != "fetched_at"]
    sinks.archive_snapshot(
        sinks.with_day_label(raw, "fetched_at").select(*raw_cols, "snapshot_date"),
        f"{out}/raw_archive",
    )
    sinks.write_table(rejected, f"{out}/pages_quarantine")
    sinks.write_table(bronze, f"{out}/bronze")
    return spark.read.parquet(f"{out}/bronze")


def pages_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages to bronze rows (metric names, cell text, fetch time as load time)."""
    out = run_folder(spark, "pages_to_bronze")
    return _bronze_from_pages(spark, read_table(spark, tables_dir, "landed_pages"), out)


def pages_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the landed pages under their page header names, before renaming,
    with page key, fetch time and row number."""
    _, raw, _ = layers.landed_to_bronze(read_table(spark, tables_dir, "landed_pages"))
    return raw


def page_extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed page: decode and table status, missing headers, irregular rows."""
    return extraction.page_extraction_audit(read_table(spark, tables_dir, "landed_pages"))


def duplicate_pages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose bytes equal another page's, with the group's first key and size."""
    landed = read_table(spark, tables_dir, "landed_pages").select(
        "page_key", F.sha2("content", 256).alias("_digest"), F.length("content").alias("_len")
    )
    groups = landed.groupBy("_digest", "_len").agg(
        F.count(F.lit(1)).alias("copies"), F.min("page_key").alias("first_key")
    ).where(F.col("copies") > 1)
    return landed.join(groups, ["_digest", "_len"]).select("page_key", "first_key", "copies")


# ---------------------------------------------------------------- typing


def _silver(spark: SparkSession, tables_dir: str, curated_at=DEFAULT_CURATED_AT) -> DataFrame:
    bronze = read_table(spark, tables_dir, "bronze_snapshots")
    companies = read_table(spark, tables_dir, "dim_empresas")
    return layers.bronze_to_silver(bronze, companies, curated_at)


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bronze rows typed; writes the silver table and its malformed-cell quarantine."""
    out = run_folder(spark, "bronze_to_silver")
    bronze = read_table(spark, tables_dir, "bronze_snapshots")
    sinks.write_table(layers.silver_quarantine(bronze), f"{out}/silver_quarantine")
    sinks.write_table(_silver(spark, tables_dir), f"{out}/silver")
    return spark.read.parquet(f"{out}/silver")


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem keeping a bronze row from clean typing; written beside silver."""
    out = run_folder(spark, "quarantine_bad_rows")
    problems = typing.quarantine_bad_rows(read_table(spark, tables_dir, "bronze_snapshots"))
    sinks.write_table(problems, f"{out}/silver_quarantine")
    return spark.read.parquet(f"{out}/silver_quarantine")


def add_constant_column(spark: SparkSession, tables_dir: str, name: str = "source",
                        value: str = "screener") -> DataFrame:
    """Bronze rows with a constant column added (or replaced in place)."""
    return layers.add_constant(read_table(spark, tables_dir, "bronze_snapshots"), name, value)


def silver_to_star_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with the calendar key, fanned out by the stock-list join."""
    return layers.silver_to_star_fact(
        _silver(spark, tables_dir),
        read_table(spark, tables_dir, "dim_calendario"),
        read_table(spark, tables_dir, "dim_stocks"),
    )


# ---------------------------------------------------------------- warehouse


def gold_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows after the warehouse mark; written as semicolon CSV with microseconds."""
    out = run_folder(spark, "gold_increment")
    increment = layers.gold_increment(
        _silver(spark, tables_dir), read_table(spark, tables_dir, "warehouse_facts")
    )
    sinks.write_table(increment, f"{out}/gold")
    result = spark.read.parquet(f"{out}/gold")
    sinks.write_csv(result, f"{out}/gold_csv")
    return result


def rebuild_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load against an empty warehouse: every silver row after 1900-01-01."""
    out = run_folder(spark, "rebuild_warehouse")
    bronze = read_table(spark, tables_dir, "bronze_snapshots")
    sinks.write_table(layers.silver_quarantine(bronze), f"{out}/silver_quarantine")
    sinks.write_table(layers.gold_increment(_silver(spark, tables_dir), None), f"{out}/warehouse")
    return spark.read.parquet(f"{out}/warehouse")


def append_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse after appending the gold increment; old files are never rewritten."""
    out = run_folder(spark, "append_increment")
    warehouse_path = f"{out}/warehouse"
    sinks.write_table(read_table(spark, tables_dir, "warehouse_facts").select(*SILVER_COLUMNS),
                      warehouse_path)
    warehouse = spark.read.parquet(warehouse_path)
    increment = layers.gold_increment(_silver(spark, tables_dir), warehouse)
    sinks.write_table(increment, f"{out}/increment")
    sinks.append_table(spark.read.parquet(f"{out}/increment"), warehouse_path)
    return spark.read.parquet(warehouse_path)


def _latest_warehouse_day(warehouse: DataFrame):
    return warehouse.agg(F.max("date")).first()[0]


def export_day(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Warehouse rows dated on or after ``day`` (default: the newest warehouse day),
    published as that day's semicolon CSV export."""
    out = run_folder(spark, "export_day")
    warehouse = read_table(spark, tables_dir, "warehouse_facts")
    day = day or _latest_warehouse_day(warehouse)
    rows = layers.export_rows(warehouse, day)
    sinks.write_dated_export(rows, f"{out}/exports", EXPORT_PREFIX, day)
    return rows


def compact_exports(spark: SparkSession, tables_dir: str, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """All exports under the prefix as one typed table; writes the date-partitioned lake.

    Lines are typed once (checkpointed), then split into the lake and the
    quarantine of lines that fail typing.
    """
    out = run_folder(spark, "compact_exports")
    objects = read_table(spark, tables_dir, "export_objects")
    typed = export_source.typed_export_rows(export_source.object_lines(objects, prefix)).checkpoint()
    sinks.write_table(
        typed.where(~F.col("_ok")).select("object_key", "line_no", "line", F.lit("typing_failed").alias("reason")),
        f"{out}/export_quarantine",
    )
    sinks.write_partitioned_parquet(typed.where(F.col("_ok")).select(*SILVER_COLUMNS), f"{out}/lake")
    return spark.read.parquet(f"{out}/lake").select(*SILVER_COLUMNS)


def export_manifest(spark: SparkSession, tables_dir: str, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """Inventory of export objects under the prefix."""
    return export_source.export_manifest(read_table(spark, tables_dir, "export_objects"), prefix)


def repair_days(spark: SparkSession, tables_dir: str, start=None, end=None, curated_at=DEFAULT_CURATED_AT) -> DataFrame:
    """The warehouse with the days from ``start`` to ``end`` written anew from bronze (default: the
    month of the newest warehouse day, up to that day)."""
    out = run_folder(spark, "repair_days")
    facts = read_table(spark, tables_dir, "warehouse_facts")
    end = end or _latest_warehouse_day(facts) or dt.date(1900, 1, 1)
    sinks.write_partitioned_parquet(facts.select(*SILVER_COLUMNS), f"{out}/warehouse")
    return repair.repair_days(
        spark, f"{out}/warehouse", f"{out}/silver_quarantine", read_table(spark, tables_dir, "bronze_snapshots"),
        read_table(spark, tables_dir, "dim_empresas"), start or end.replace(day=1), end, curated_at)


def complete_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse facts with company and calendar keys; writes both dimensions with the rows they lacked."""
    out = run_folder(spark, "complete_star_schema")
    facts = read_table(spark, tables_dir, "warehouse_facts")
    sinks.write_table(star.complete_calendar(facts, read_table(spark, tables_dir, "dim_calendario")), f"{out}/dim_calendario")
    sinks.write_table(star.complete_companies(facts, read_table(spark, tables_dir, "dim_empresas"),
                                              read_table(spark, tables_dir, "dim_stocks")), f"{out}/dim_empresas")
    sinks.write_table(star.star_facts(facts, spark.read.parquet(f"{out}/dim_empresas"), spark.read.parquet(f"{out}/dim_calendario")),
                      f"{out}/fact")
    return spark.read.parquet(f"{out}/fact")


# ---------------------------------------------------------------- loads


def distinct_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct load time with its row count and distinct tickers."""
    return incremental.load_summary(read_table(spark, tables_dir, "bronze_snapshots"))


def latest_two_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two newest distinct load times."""
    return incremental.latest_loads(read_table(spark, tables_dir, "bronze_snapshots"), "LOADED_DATE", 2)


def previous_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second-newest load time, the only one, or 1900-01-01."""
    return incremental.previous_load(read_table(spark, tables_dir, "bronze_snapshots"))


# ---------------------------------------------------------------- snapshots


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.clean_snapshots(read_table(spark, tables_dir, "bronze_snapshots"))


def clean_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated snapshots keyed by normalised ticker."""
    return _clean(spark, tables_dir)


def latest_snapshot_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's newest snapshot."""
    return snapshots.latest_snapshot_per_ticker(_clean(spark, tables_dir))


def daily_last_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ticker and day: the day's last load."""
    return snapshots.daily_last_snapshot(_clean(spark, tables_dir))


def snapshot_asof_day(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Each ticker's newest snapshot on or before ``day`` (default: the middle of the
    loaded span, so that some tickers are seen only later)."""
    clean = _clean(spark, tables_dir)
    if day is None:
        lo, hi = _loaded_span(spark, tables_dir)
        day = lo + dt.timedelta(days=(hi - lo).days // 2)
    return snapshots.snapshot_asof_day(clean, day)




def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.daily_last_snapshot(_clean(spark, tables_dir))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.latest_snapshot_per_ticker(_clean(spark, tables_dir))


def _span(df: DataFrame, column: str = "date"):
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    return (lo or dt.date(1900, 1, 1)), (hi or dt.date(1900, 1, 1))


def _loaded_span(spark: SparkSession, tables_dir: str):
    """First and last day of typed snapshots, read from two bronze columns only."""
    bronze = read_table(spark, tables_dir, "bronze_snapshots")
    ticker = snapshots.normalized_ticker("Papel")
    valid = bronze.where(ticker.isNotNull() & (ticker != "") & F.col("LOADED_DATE").isNotNull())
    return _span(valid.select(F.to_date("LOADED_DATE").alias("date")))


def unpivot_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshots in long form: one row per ticker, load and non-null metric."""
    return cross_section.unpivot_metrics(_clean(spark, tables_dir))


# ---------------------------------------------------------------- price history


def price_day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price change against each ticker's previous observed day."""
    return timeseries.price_day_over_day_change(_daily(spark, tables_dir))


def price_moving_average(spark: SparkSession, tables_dir: str, window: int = 20) -> DataFrame:
    """Moving average of the daily price over each ticker's last observed days."""
    return timeseries.price_moving_average(_daily(spark, tables_dir), window)


def split_adjusted_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily prices with the share splits found in them, and adjusted for all later splits."""
    return timeseries.split_adjusted_prices(_daily(spark, tables_dir))


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily index of the whole market, weighted by liquidity."""
    return timeseries.market_index(_daily(spark, tables_dir))


def ticker_period_return(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Price return between first and last priced day in the period (default: all days)."""
    daily = _daily(spark, tables_dir)
    lo, hi = _loaded_span(spark, tables_dir) if start is None or end is None else (start, end)
    return timeseries.ticker_period_return(daily, start or lo, end or hi)


def max_drawdown_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each ticker's daily price."""
    return timeseries.max_drawdown_per_ticker(_daily(spark, tables_dir))


def price_trend_slope(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Least-squares log-price trend per ticker over the period (default: all days)."""
    daily = _daily(spark, tables_dir)
    lo, hi = _loaded_span(spark, tables_dir) if start is None or end is None else (start, end)
    return timeseries.price_trend_slope(daily, start or lo, end or hi)


def weekly_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly open, high, low and close of each ticker's daily price."""
    return timeseries.weekly_price_summary(_daily(spark, tables_dir))


def forward_filled_price_panel(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Ticker-by-calendar-day price panel with the last price carried forward
    (default period: the loaded span)."""
    daily = _daily(spark, tables_dir)
    lo, hi = _loaded_span(spark, tables_dir) if start is None or end is None else (start, end)
    return timeseries.forward_filled_price_panel(
        daily, read_table(spark, tables_dir, "dim_calendario"), start or lo, end or hi
    )


def liquid_universe(spark: SparkSession, tables_dir: str, start=None, end=None,
                    min_liquidity: float = 1_000_000) -> DataFrame:
    """Tickers liquid on every day they traded in the period (default: all days)."""
    daily = _daily(spark, tables_dir)
    lo, hi = _loaded_span(spark, tables_dir) if start is None or end is None else (start, end)
    return timeseries.liquid_universe(daily, start or lo, end or hi, min_liquidity)


# ---------------------------------------------------------------- cross-sections


def metric_percentile_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily percentile ranks on PL, ROE and DivYield."""
    return cross_section.metric_percentile_ranks(_daily(spark, tables_dir))


def metric_outliers_per_day(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Metric values beyond z standard deviations of the day's mean."""
    return cross_section.metric_outliers_per_day(_daily(spark, tables_dir), z)


def impute_missing_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closing rows with nulls filled by the day's median."""
    return cross_section.impute_missing_metrics(_daily(spark, tables_dir))


def segment_daily_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily median valuation and return metrics per listing segment."""
    return cross_section.segment_daily_medians(
        _daily(spark, tables_dir), read_table(spark, tables_dir, "dim_empresas")
    )


def valuation_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distribution of tickers over price-to-earnings bands."""
    return cross_section.valuation_histogram(_daily(spark, tables_dir))


def top_dividend_yield_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the tickers with the highest dividend yield (ties kept)."""
    return cross_section.top_dividend_yield_per_day(_daily(spark, tables_dir), k)


def metric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every metric pair across current tickers."""
    return cross_section.metric_correlations(_current(spark, tables_dir))


def value_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheap, dividend-paying, liquid current tickers."""
    return screens.value_screen(_current(spark, tables_dir))


def magic_formula_ranking(spark: SparkSession, tables_dir: str, k: int = 30,
                          min_liquidity: float = 0.0) -> DataFrame:
    """Best k current tickers by earnings yield plus return on capital ranks."""
    return screens.magic_formula_ranking(_current(spark, tables_dir), k, min_liquidity)


def backtest_magic_formula(spark: SparkSession, tables_dir: str, k: int = 30,
                           min_liquidity: float = 0.0) -> DataFrame:
    """Monthly returns of the best-ranked tickers against those of the whole market."""
    return backtest.backtest_magic_formula(_daily(spark, tables_dir), k, min_liquidity)


def metric_predictive_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each metric ranked tickers by the return of the month that followed."""
    return backtest.metric_predictive_power(_daily(spark, tables_dir))


def ticker_nearest_peers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Exact k most similar current tickers by standardised PL, PVP, ROE, DivYield."""
    return peers.ticker_nearest_peers(_current(spark, tables_dir), k)


def fundamentals_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """K-means clusters of current tickers over standardised fundamentals."""
    return peers.fundamentals_clusters(_current(spark, tables_dir), k)


# ---------------------------------------------------------------- approximate


def approx_distinct_tickers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tickers loaded each day."""
    return screens.approx_distinct_tickers_per_day(_clean(spark, tables_dir))


def approx_metric_quantiles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily percentiles of every metric."""
    return screens.approx_metric_quantiles_per_day(_daily(spark, tables_dir))


def heavy_hitter_tickers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``share`` of all snapshot rows."""
    return screens.heavy_hitter_tickers(read_table(spark, tables_dir, "bronze_snapshots"), share)


# ---------------------------------------------------------------- dimensions


def segment_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each ticker's listing segment."""
    return dimensions.segment_history_scd2(read_table(spark, tables_dir, "dim_stocks"))


def point_in_time_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot with the listing segment valid at its load time."""
    return dimensions.point_in_time_segment(
        _clean(spark, tables_dir), read_table(spark, tables_dir, "dim_stocks")
    )


def issuer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share classes grouped by issuer root."""
    return dimensions.issuer_groups(read_table(spark, tables_dir, "dim_empresas"))


def dimension_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose repeated dimension rows multiply fact rows."""
    return dimensions.dimension_fanout_report(
        read_table(spark, tables_dir, "bronze_snapshots"),
        read_table(spark, tables_dir, "dim_empresas"),
        read_table(spark, tables_dir, "dim_stocks"),
    )


def stale_tickers(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Listed tickers not loaded in the last ``days`` days before ``as_of``
    (default: the newest loaded day)."""
    clean = _clean(spark, tables_dir)
    as_of = as_of or _loaded_span(spark, tables_dir)[1]
    return dimensions.stale_tickers(clean, read_table(spark, tables_dir, "dim_empresas"), as_of, days)


def ticker_coverage_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily tickers seen, known companies and coverage of the company list."""
    return dimensions.ticker_coverage_per_day(
        _clean(spark, tables_dir), read_table(spark, tables_dir, "dim_empresas")
    )


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers appearing or vanishing between consecutive observed days."""
    return dimensions.listing_changes(_clean(spark, tables_dir))


def calendar_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load days missing from the calendar dimension."""
    return dimensions.calendar_gap_report(
        read_table(spark, tables_dir, "bronze_snapshots"), read_table(spark, tables_dir, "dim_calendario")
    )


def unmatched_tickers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot tickers that find no company."""
    return dimensions.unmatched_tickers_report(
        read_table(spark, tables_dir, "bronze_snapshots"), read_table(spark, tables_dir, "dim_empresas")
    )


# ---------------------------------------------------------------- warehouse upkeep


def upsert_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse merged with typed rows, one row per incoming key; the merged table
    is written to a new folder, so readers of the old one are never disturbed."""
    out = run_folder(spark, "upsert_warehouse")
    merged = warehouse.upsert_warehouse(
        _silver(spark, tables_dir), read_table(spark, tables_dir, "warehouse_facts")
    )
    sinks.write_table(merged, f"{out}/warehouse")
    return spark.read.parquet(f"{out}/warehouse")


def _lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _ = layers.compact_exports(read_table(spark, tables_dir, "export_objects"))
    return rows


def dedupe_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted lake collapsed to one row per record, latest curation winning."""
    return warehouse.dedupe_lake(_lake(spark, tables_dir))


def warehouse_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse records appended more than once."""
    return warehouse.warehouse_duplicates_report(read_table(spark, tables_dir, "warehouse_facts"))


def skipped_loads_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads at or before the mark that the warehouse lacks."""
    return warehouse.skipped_loads_report(
        read_table(spark, tables_dir, "bronze_snapshots"), read_table(spark, tables_dir, "warehouse_facts")
    )


def warehouse_lake_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per day in the warehouse and in the lake built from exports."""
    return warehouse.warehouse_lake_reconciliation(
        read_table(spark, tables_dir, "warehouse_facts"), _lake(spark, tables_dir)
    )


def missing_exports_report(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Weekdays without an export object (default period: first to last export day)."""
    manifest = export_source.export_manifest(read_table(spark, tables_dir, "export_objects"))
    lo, hi = _span(manifest, "export_day") if start is None or end is None else (start, end)
    return warehouse.missing_exports_report(
        manifest, read_table(spark, tables_dir, "dim_calendario"), start or lo, end or hi
    )


# ---------------------------------------------------------------- daily runs


def _deployment(spark: SparkSession, tables_dir: str, job: str):
    layout = daily.Layout(run_folder(spark, job))
    daily.init_warehouse(spark, layout, read_table(spark, tables_dir, "warehouse_facts"))
    return layout


def _newest_landed_day(landed: DataFrame):
    return landed.agg(F.max(F.to_date("fetched_at"))).first()[0]


def daily_run(spark: SparkSession, tables_dir: str, day=None,
              curated_at=DEFAULT_CURATED_AT) -> DataFrame:
    """Run one day end to end (default: the newest landed day); returns the rows
    appended to the warehouse."""
    layout = _deployment(spark, tables_dir, "daily_run")
    landed = read_table(spark, tables_dir, "landed_pages")
    return daily.daily_run(
        spark, landed, read_table(spark, tables_dir, "dim_empresas"), layout,
        day or _newest_landed_day(landed), curated_at,
        existing_exports=read_table(spark, tables_dir, "export_objects"),
    )


def daily_run_restart(spark: SparkSession, tables_dir: str, day=None,
                      curated_at=DEFAULT_CURATED_AT, stop_after: str = "append") -> DataFrame:
    """A daily run stopped after ``stop_after`` and started again with the same day
    and curation time; returns the rows appended over both attempts."""
    layout = _deployment(spark, tables_dir, "daily_run_restart")
    landed = read_table(spark, tables_dir, "landed_pages")
    companies = read_table(spark, tables_dir, "dim_empresas")
    exports = read_table(spark, tables_dir, "export_objects")
    day = day or _newest_landed_day(landed)
    daily.daily_run(spark, landed, companies, layout, day, curated_at, exports, until=stop_after)
    return daily.daily_run(spark, landed, companies, layout, day, curated_at, exports)


def backfill_days(spark: SparkSession, tables_dir: str, start=None, end=None,
                  curated_at=DEFAULT_CURATED_AT) -> DataFrame:
    """Run the daily job for each day from ``start`` to ``end`` in order (default:
    from the warehouse mark's day to the newest landed day); returns all rows
    appended."""
    layout = _deployment(spark, tables_dir, "backfill_days")
    landed = read_table(spark, tables_dir, "landed_pages")
    if start is None:
        mark = daily.current_mark(spark, layout)
        start = mark.date() if mark is not None else _loaded_span(spark, tables_dir)[0]
    end = end or _newest_landed_day(landed)
    return daily.backfill_days(
        spark, landed, read_table(spark, tables_dir, "dim_empresas"), layout, start, end, curated_at,
        existing_exports=read_table(spark, tables_dir, "export_objects"),
    )


# ---------------------------------------------------------------- streams


def _stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the table ``<tables_dir>/<name>.parquet``, a file or a folder."""
    schema, folder = read_table(spark, tables_dir, name).schema, tables_dir.rstrip("/")
    # Spark streams a single file only when a pattern finds it; this one matches just the table's name.
    return streams.read_stream(spark, f"{folder}/{name}[.]parquet", schema, base_path=folder)


def stream_pages_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages streamed into bronze rows; returns the bronze table."""
    out = run_folder(spark, "stream_pages_to_bronze")
    streams.stream_pages_to_bronze(_stream_of(spark, tables_dir, "landed_pages"), out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/bronze").drop("batch_id")


def stream_bronze_to_silver(spark: SparkSession, tables_dir: str,
                            curated_at=DEFAULT_CURATED_AT) -> DataFrame:
    """Bronze rows streamed into silver; returns the silver table."""
    out = run_folder(spark, "stream_bronze_to_silver")
    streams.stream_bronze_to_silver(
        _stream_of(spark, tables_dir, "bronze_snapshots"), read_table(spark, tables_dir, "dim_empresas"),
        curated_at, out, f"{out}/_checkpoint",
    )
    return spark.read.parquet(f"{out}/silver").drop("batch_id")


def stream_dedupe_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze stream without repeated rows; returns the deduplicated table."""
    out = run_folder(spark, "stream_dedupe_snapshots")
    streams.stream_dedupe_snapshots(_stream_of(spark, tables_dir, "bronze_snapshots"),
                                    f"{out}/snapshots", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/snapshots")


def stream_daily_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day running counts from the bronze stream; returns the final counts."""
    out = run_folder(spark, "stream_daily_load_counts")
    streams.stream_daily_load_counts(_stream_of(spark, tables_dir, "bronze_snapshots"),
                                     f"{out}/counts", f"{out}/_checkpoint")
    return streams.daily_counts_table(spark.read.parquet(f"{out}/counts"))


def stream_latest_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept table of each ticker's newest snapshot, maintained from the stream."""
    out = run_folder(spark, "stream_latest_per_ticker")
    streams.stream_latest_per_ticker(_stream_of(spark, tables_dir, "bronze_snapshots"),
                                     f"{out}/latest", f"{out}/_checkpoint")
    return streams.read_kept(spark, f"{out}/latest")


def stream_warehouse_append(spark: SparkSession, tables_dir: str,
                            curated_at=DEFAULT_CURATED_AT) -> DataFrame:
    """Rows past the warehouse mark appended from the bronze stream; returns them."""
    out = run_folder(spark, "stream_warehouse_append")
    streams.start_warehouse(read_table(spark, tables_dir, "warehouse_facts"), f"{out}/warehouse")
    streams.stream_warehouse_append(
        _stream_of(spark, tables_dir, "bronze_snapshots"), read_table(spark, tables_dir, "dim_empresas"),
        f"{out}/warehouse", curated_at, f"{out}/_checkpoint",
    )
    return streams.appended_rows(spark, f"{out}/warehouse")


# ---------------------------------------------------------------- quality


def metric_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily missing, malformed and parsed cell counts per metric column."""
    return quality.metric_quality_report(read_table(spark, tables_dir, "bronze_snapshots"))


def intraday_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose metrics changed between loads of the same day."""
    return quality.intraday_revisions(_clean(spark, tables_dir))
