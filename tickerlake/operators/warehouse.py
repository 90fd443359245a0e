"""Warehouse maintenance: merges, deduplication and consistency reports.

Record keys are ``Papel, LOADED_DATE, fk_empresas``. Picks inside a key use an
aggregate (``min`` over an ordering struct) so repeated rows are combined map-side
before the shuffle; reports pre-aggregate the large side before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.snapshots import epoch_micros
from tickerlake.schema import METRICS, SILVER_COLUMNS

RECORD_KEY = ("Papel", "LOADED_DATE", "fk_empresas")


def _pick(keys, order: list[Column]) -> Column:
    rest = [c for c in SILVER_COLUMNS if c not in keys]
    return F.min(F.struct(*order, *[F.col(c).alias(f"_v_{c}") for c in rest]))


def _unpack(picked: DataFrame, keys) -> DataFrame:
    rest = [c for c in SILVER_COLUMNS if c not in keys]
    return picked.select(*keys, *[F.col("_pick")[f"_v_{c}"].alias(c) for c in rest]).select(*SILVER_COLUMNS)


def upsert_warehouse(incoming: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Merge typed rows into the warehouse: one row per incoming key, incoming wins.

    Warehouse rows whose key no incoming row has are kept unchanged with their
    repeats. Distinct incoming rows sharing a key resolve to the first by the 20
    metrics ascending, nulls first.
    """
    keys = list(RECORD_KEY)
    rows = incoming.where(F.col("Papel").isNotNull() & F.col("LOADED_DATE").isNotNull())
    order = [F.col(m).alias(f"_o_{m}") for m in METRICS]
    picked = _unpack(rows.groupBy(*keys).agg(_pick(keys, order).alias("_pick")), keys)
    cond = [warehouse[k].eqNullSafe(picked[k]) for k in keys]
    kept = warehouse.select(*SILVER_COLUMNS).join(
        picked.select(*keys), cond, "left_anti"
    )
    return kept.unionByName(picked)


def dedupe_lake(lake: DataFrame) -> DataFrame:
    """One row per record: the latest curation wins (null least), then metrics ascending."""
    keys = list(RECORD_KEY)
    ts = F.col("silver_timestamp")
    newest_first = F.when(ts.isNull(), F.lit(None).cast("long")).otherwise(-epoch_micros(ts))
    order = [
        ts.isNull().alias("_o_null_curation"),
        newest_first.alias("_o_curation"),
        *[F.col(m).alias(f"_o_{m}") for m in METRICS],
    ]
    return _unpack(lake.groupBy(*keys).agg(_pick(keys, order).alias("_pick")), keys)


def warehouse_duplicates_report(warehouse: DataFrame) -> DataFrame:
    """Records appended more than once: row count and distinct full rows per key."""
    per_row = warehouse.groupBy(*SILVER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*RECORD_KEY).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).where(F.col("rows") > 1)


def skipped_loads_report(bronze: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Loads at or before the warehouse mark with rows missing from the warehouse."""
    mark = warehouse.agg(F.max("LOADED_DATE")).scalar()
    per_key = bronze.where(
        F.col("Papel").isNotNull() & (F.col("LOADED_DATE") <= mark)
    ).groupBy("Papel", "LOADED_DATE").agg(F.count(F.lit(1)).alias("_n"))
    present = warehouse.select("Papel", "LOADED_DATE").distinct()
    missing = per_key.join(present, ["Papel", "LOADED_DATE"], "left_anti")
    return missing.groupBy("LOADED_DATE").agg(
        F.sum("_n").alias("missing_rows"), F.count(F.lit(1)).alias("missing_tickers")
    )


def warehouse_lake_reconciliation(warehouse: DataFrame, lake: DataFrame) -> DataFrame:
    """Row counts per date (null is one date) in the warehouse and the lake."""
    w = warehouse.groupBy("date").agg(F.count(F.lit(1)).alias("warehouse_rows"))
    lk = lake.groupBy(F.col("date").alias("_ldate")).agg(F.count(F.lit(1)).alias("lake_rows"))
    joined = w.join(lk, w["date"].eqNullSafe(lk["_ldate"]), "full")
    return joined.select(
        F.coalesce("date", "_ldate").alias("date"),
        F.coalesce("warehouse_rows", F.lit(0)).alias("warehouse_rows"),
        F.coalesce("lake_rows", F.lit(0)).alias("lake_rows"),
    ).withColumn("difference", F.col("lake_rows") - F.col("warehouse_rows"))


def missing_exports_report(manifest: DataFrame, calendar: DataFrame, start, end) -> DataFrame:
    """Weekdays in [start, end] from the calendar that have no export object."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = calendar.select(F.col("data").cast("date").alias("day")).where(
        F.col("day").between(lo, hi) & F.dayofweek("day").between(2, 6)
    ).distinct()
    exported = manifest.where(F.col("export_day").isNotNull()).select(
        F.col("export_day").alias("day")
    ).distinct()
    return days.join(exported, "day", "left_anti")
