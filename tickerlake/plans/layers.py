"""Layer transforms: pages -> raw -> bronze -> silver -> star fact / gold -> export -> lake.

Each function takes DataFrames and parameters and returns DataFrames; writing is
left to the caller (see :mod:`tickerlake.plans.daily`), so the same transforms
serve batch jobs, backfills and streams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.extraction import (
    EMPTY,
    MISSING_HEADER,
    NO_TABLE,
    OK,
    label_rows,
    page_status,
    parse_pages,
    raw_to_bronze,
    split_rows,
)
from tickerlake.operators.incremental import filter_after_high_water, filter_from_day
from tickerlake.operators.lookups import lookup_calendar, lookup_company, lookup_stock
from tickerlake.operators.partitioning import spread_over_slots
from tickerlake.operators.typing import malformed_metric_rows, typed_metrics
from tickerlake.schema import (
    BRONZE_COLUMNS,
    EXPORT_PREFIX,
    RESULT_TABLE_ID,
    SILVER_COLUMNS,
    STAR_FACT_COLUMNS,
)
from tickerlake.sources.exports import parse_exports
from tickerlake.sources.pages import with_decoded_html


def timestamp_literal(at) -> Column:
    """A naive timestamp constant (``datetime`` or ISO text) as TIMESTAMP_NTZ."""
    text = at.isoformat(sep=" ") if isinstance(at, dt.datetime) else str(at)
    return F.lit(text).cast("timestamp_ntz")


def stamp_batch(df: DataFrame, name: str, at) -> DataFrame:
    """Give every row the same timestamp ``at`` in column ``name``."""
    return df.withColumn(name, timestamp_literal(at))


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add (or replace in place) a column holding ``value`` on every row."""
    return df.withColumn(name, F.lit(value))


def derive_date(df: DataFrame, source: str = "LOADED_DATE", name: str = "date") -> DataFrame:
    """Add the calendar day of a timestamp column."""
    return df.withColumn(name, F.to_date(source))


def parse_timestamps(df: DataFrame, columns) -> DataFrame:
    """ISO text columns (``yyyy-MM-dd HH:mm:ss[.ffffff]``) to naive timestamps."""
    return df.withColumns({c: F.col(c).try_cast("timestamp_ntz") for c in columns})


def union_by_name(frames, seed_schema=None) -> DataFrame:
    """Stack tables by column name, keeping repeats and extra columns.

    A column missing from some tables is null there. With ``seed_schema``
    (a ``StructType``), its columns come first, in its order and types.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("no tables to stack")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    if seed_schema is not None:
        seeded = [
            (F.col(f.name) if f.name in out.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in seed_schema.fields
        ]
        extra = [c for c in out.columns if c not in seed_schema.fieldNames()]
        out = out.select(*seeded, *extra)
    return out


def project_layer(df: DataFrame, columns) -> DataFrame:
    """Keep and order a fixed column list; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*columns)


def landed_to_bronze(landed: DataFrame, table_id: str = RESULT_TABLE_ID, materialize=None):
    """Landed pages to bronze rows, with the pages rejected on the way.

    Returns ``(bronze, raw, rejected_pages)``: bronze keeps ``page_key`` and
    ``row_index`` for lineage; raw is the same rows under page header names plus
    ``fetched_at``; rejected pages carry a reason (undecodable, unsupported_charset,
    no_table, missing_header). All three derive from one per-page parse; pass
    ``materialize`` (such as ``DataFrame.checkpoint``) to compute that parse once
    when more than one of them is written.
    """
    parsed = split_rows(page_status(parse_pages(with_decoded_html(landed), table_id)))
    if materialize is not None:
        parsed = materialize(parsed)
    decoded = F.col("decode_error").isNull()
    rejected = parsed.where(~decoded | F.col("status").isin(NO_TABLE, MISSING_HEADER)).select(
        "page_key", "fetched_at", F.coalesce("decode_error", "status").alias("reason")
    )
    raw = label_rows(parsed.where(decoded & F.col("status").isin(OK, EMPTY)))
    return raw_to_bronze(raw), raw, rejected


def bronze_to_silver(bronze: DataFrame, companies: DataFrame, curated_at) -> DataFrame:
    """Type every bronze row: company key and segment, date, curation stamp, metrics.

    Each row joins every company row with exactly its ticker (repeats multiply) or
    keeps one row with key 999999. Metrics parse from their own text; malformed
    cells become null (see :func:`silver_quarantine`).
    """
    keyed = lookup_company(spread_over_slots(bronze.select(*BRONZE_COLUMNS)), companies)
    typed = keyed.withColumns(
        {
            "date": F.to_date("LOADED_DATE"),
            "silver_timestamp": timestamp_literal(curated_at),
            **typed_metrics(),
        }
    )
    return typed.select(*SILVER_COLUMNS)


def silver_quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows with malformed metric text, one row per bad cell, naming the column."""
    return malformed_metric_rows(spread_over_slots(bronze))


def silver_to_star_fact(silver: DataFrame, calendar: DataFrame, stocks: DataFrame) -> DataFrame:
    """Star fact rows: calendar key second, repeated once per matching stock-list row."""
    with_day = lookup_calendar(silver, calendar)
    fanned = lookup_stock(with_day, stocks)
    return fanned.select(*STAR_FACT_COLUMNS)


def gold_increment(silver: DataFrame, warehouse: DataFrame | None) -> DataFrame:
    """Silver rows loaded strictly after the warehouse's high-water mark."""
    return filter_after_high_water(silver, warehouse, "LOADED_DATE")


def export_rows(warehouse: DataFrame, day) -> DataFrame:
    """Warehouse rows dated on or after ``day``; rows with a null date are excluded."""
    return filter_from_day(warehouse.select(*SILVER_COLUMNS), day, "date")


def compact_exports(objects: DataFrame, prefix: str = EXPORT_PREFIX):
    """Every export under ``prefix`` as one typed table, plus its line quarantine."""
    return parse_exports(objects, prefix)
