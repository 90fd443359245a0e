"""The daily job, end to end, safe to restart, and its backfill over a range of days.

One run for ``day`` and ``curated_at``:

1. ``archive``: raw rows of the day's pages, one CSV partition per fetch day;
2. ``bronze``: bronze rows of the day (and rejected pages with a reason);
3. ``silver``: typed rows of the day (and the malformed-cell quarantine);
4. ``append``: the rows after the warehouse mark, appended as the day's batch;
5. ``export``: warehouse rows dated on or after the day, as that day's CSV export;
6. ``lake``: every export compacted into the date-partitioned Parquet lake.

Every step writes whole partitions named by the day (dynamic partition
overwrite), so redoing a step replaces exactly what it wrote before. The
warehouse is partitioned by ``load_batch`` and ``date``; a day's batch is computed
against the mark of the batches *before* it, kept in a small marks table (one row
per batch), so a rerun computes the same rows and replaces its own batch: nothing
is appended twice and nothing is lost. Neither the mark nor the day's export scans
the whole warehouse: the mark comes from the marks table and the export prunes to
its date partitions. Finished steps are recorded in a small run log and skipped on
restart.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tickerlake.operators.typing import malformed_cells, malformed_metric_rows
from tickerlake.plans import layers
from tickerlake.schema import BRONZE_SCHEMA, EXPORT_PREFIX, SILVER_COLUMNS, SILVER_SCHEMA
from tickerlake.sinks import files as sinks
from tickerlake.sources import exports as export_source

STEPS = ("archive", "bronze", "silver", "append", "export", "lake")

# Batch name of the rows a warehouse started with; sorts before every day.
BASE_BATCH = "0000-00-00"


class Layout:
    """Paths of the tables one deployment keeps under ``root``."""

    def __init__(self, root: str, export_prefix: str = EXPORT_PREFIX):
        self.root = root.rstrip("/")
        self.export_prefix = export_prefix

    raw_archive = property(lambda s: f"{s.root}/raw_archive")
    pages_quarantine = property(lambda s: f"{s.root}/pages_quarantine")
    bronze = property(lambda s: f"{s.root}/bronze")
    silver = property(lambda s: f"{s.root}/silver")
    silver_quarantine = property(lambda s: f"{s.root}/silver_quarantine")
    warehouse = property(lambda s: f"{s.root}/warehouse")
    marks = property(lambda s: f"{s.root}/_marks")
    start_marks = property(lambda s: f"{s.root}/_start_marks")
    export_index = property(lambda s: f"{s.root}/_export_index")
    exports = property(lambda s: f"{s.root}/exports")
    export_quarantine = property(lambda s: f"{s.root}/export_quarantine")
    lake = property(lambda s: f"{s.root}/lake")
    run_log = property(lambda s: f"{s.root}/_run_log")


def _read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


def _read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` read with ``schema``; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _with_string(schema: StructType, *names: str) -> StructType:
    return StructType(list(schema.fields) + [StructField(n, StringType(), True) for n in names])


BRONZE_TABLE = _with_string(
    StructType([StructField("page_key", StringType()), StructField("row_index", IntegerType())]
               + list(BRONZE_SCHEMA.fields)),
    "run_day",
)
SILVER_TABLE = _with_string(SILVER_SCHEMA, "run_day")
WAREHOUSE_TABLE = _with_string(SILVER_SCHEMA, "load_batch")
MARKS_TABLE = StructType([StructField("mark", TimestampNTZType()), StructField("load_batch", StringType())])
EXPORT_INDEX = StructType([
    StructField("object_key", StringType()), StructField("max_date", DateType()),
    StructField("undated", BooleanType()), StructField("source", StringType()),
])
# Index partition of the export objects that existed before this deployment.
EXISTING_EXPORTS = "existing"
RUN_LOG = StructType([StructField(n, StringType()) for n in ("day", "curated_at", "step")])


def _write_day(df: DataFrame, path: str, *columns: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(columns or ("run_day",)))
        .parquet(path)
    )


def _write_warehouse(rows: DataFrame, layout: Layout) -> None:
    _write_day(rows.select(*SILVER_COLUMNS, "load_batch"), layout.warehouse, "load_batch", "date")


def init_warehouse(spark: SparkSession, layout: Layout, facts: DataFrame) -> None:
    """Start a warehouse from existing fact rows (the base batch), unless one exists."""
    if _read_or_none(spark, layout.warehouse) is None:
        _write_warehouse(facts.withColumn("load_batch", F.lit(BASE_BATCH)), layout)
        mark = spark.read.parquet(layout.warehouse).agg(F.max("LOADED_DATE").alias("mark"))
        _write_day(mark.withColumn("load_batch", F.lit(BASE_BATCH)), layout.marks, "load_batch")


def current_mark(spark: SparkSession, layout: Layout):
    """The warehouse's high-water mark (None when it has no rows), from the marks table."""
    return _read_table(spark, layout.marks, MARKS_TABLE).agg(F.max("mark")).first()[0]


def read_warehouse(spark: SparkSession, layout: Layout) -> DataFrame:
    """The warehouse rows in the silver shape."""
    return _read_table(spark, layout.warehouse, WAREHOUSE_TABLE).select(*SILVER_COLUMNS)


def _completed(spark: SparkSession, layout: Layout, days, curated_at: str) -> set[tuple[str, str]]:
    """(day, step) pairs already finished for these days and curation time."""
    log = _read_table(spark, layout.run_log, RUN_LOG)
    done = log.where(F.col("day").isin(list(days)) & (F.col("curated_at") == curated_at))
    return {(r.day, r.step) for r in done.select("day", "step").distinct().collect()}


def _mark_done(spark: SparkSession, layout: Layout, days, curated_at: str, step: str) -> None:
    rows = spark.createDataFrame([(d, curated_at, step) for d in days], RUN_LOG)
    rows.coalesce(1).write.mode("append").parquet(layout.run_log)


def _archive(raw: DataFrame, layout: Layout) -> None:
    cols = [F.col(f"`{c}`") for c in raw.columns if c != "fetched_at"]
    sinks.archive_snapshot(sinks.with_day_label(raw, "fetched_at").select(*cols, "snapshot_date"),
                           layout.raw_archive)


def _batch_mark(spark: SparkSession, layout: Layout, batch: str) -> DataFrame:
    """The warehouse's mark when ``batch`` was first appended, as a one-column target table.

    It is saved then, so a rerun of the batch selects the same rows, even after later days.
    """
    def saved() -> DataFrame:
        return _read_table(spark, layout.start_marks, MARKS_TABLE).where(F.col("load_batch") == batch)

    if saved().isEmpty():
        others = _read_table(spark, layout.marks, MARKS_TABLE).where(F.col("load_batch") != batch)
        _write_day(others.agg(F.max("mark").alias("mark")).withColumn("load_batch", F.lit(batch)),
                   layout.start_marks, "load_batch")
    return saved().select(F.col("mark").alias("LOADED_DATE"))


def _write_marks(spark: SparkSession, layout: Layout, todo: list[str]) -> None:
    """Record the mark after each of the days just appended (running maximum)."""
    before = _read_table(spark, layout.marks, MARKS_TABLE).where(F.col("load_batch") < todo[0])
    start = before.agg(F.max("mark")).scalar()
    appended = _read_table(spark, layout.warehouse, WAREHOUSE_TABLE).where(F.col("load_batch").isin(todo))
    per_batch = appended.groupBy("load_batch").agg(F.max("LOADED_DATE").alias("_top"))
    days = spark.createDataFrame([(d,) for d in todo], "load_batch string")
    running = F.max("_top").over(Window.orderBy("load_batch").rowsBetween(Window.unboundedPreceding, 0))
    marks = days.join(per_batch, "load_batch", "left").select(
        "load_batch", F.greatest(running, start).alias("mark")
    )
    _write_day(marks.select("mark", "load_batch"), layout.marks, "load_batch")


def _write_index(rows: DataFrame, layout: Layout) -> None:
    _write_day(rows.select("object_key", "max_date", "undated", "source"), layout.export_index, "source")


def _dates_of(typed: DataFrame) -> DataFrame:
    """Each export's first and last date, and whether it has rows without one."""
    return typed.groupBy("object_key").agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"),
                                           F.max(F.col("date").isNull()).alias("undated"))


def _index_late_exports(spark: SparkSession, layout: Layout, exports: DataFrame, from_day: str) -> tuple[str, bool]:
    """Index export objects that arrived after the lake was built.

    Returns the first day whose lake partition must be rewritten (``from_day``, or an
    earlier day that a late object holds), and whether late objects hold rows without a date.
    """
    index = _read_table(spark, layout.export_index, EXPORT_INDEX).where(F.col("source") == EXISTING_EXPORTS)
    late = exports.where(F.col("object_key").startswith(layout.export_prefix)).join(index, "object_key", "left_anti")
    typed = export_source.typed_export_rows(export_source.object_lines(late, layout.export_prefix)).where(F.col("_ok"))
    found = late.select("object_key").join(_dates_of(typed), "object_key", "left").checkpoint()
    if found.isEmpty():
        return from_day, False
    rows = found.select("object_key", "max_date", "undated", F.lit(EXISTING_EXPORTS).alias("source"))
    _write_index(index.select(rows.columns).unionByName(rows).checkpoint(), layout)
    first, undated = found.agg(F.date_format(F.min("min_date"), "yyyy-MM-dd"), F.max("undated")).first()
    return min(from_day, first or from_day), bool(undated)


def _compact(spark: SparkSession, layout: Layout, existing_exports: DataFrame | None,
             from_day: str) -> None:
    """Compact the exports into the lake.

    A new lake is built from every export, and the export index records the
    greatest date of each existing export object. Afterwards a day's export only
    holds rows dated on or after that day, so a run rewrites only the date
    partitions from its first day on, reading only the exports whose greatest date
    reaches that day (older exports may hold those dates too); other dates keep
    their files. Rows without a date are rewritten when a late export brings some. Lines that fail typing go to the export quarantine, under the first
    day of the run that read them.
    """
    lake_exists, undated = _read_or_none(spark, layout.lake) is not None, False
    if lake_exists and existing_exports is not None:
        from_day, undated = _index_late_exports(spark, layout, existing_exports, from_day)
    own_paths = [f"{layout.exports}/{layout.export_prefix}*"]
    objects = existing_exports
    if lake_exists:
        index = _read_table(spark, layout.export_index, EXPORT_INDEX).where(
            F.col("max_date").isNull() | (F.col("max_date") >= F.lit(from_day).cast("date")) | (F.col("undated") & F.lit(undated))
        )
        keys = index.select("object_key", "source")
        own_paths = [r.object_key for r in keys.where(F.col("source") != EXISTING_EXPORTS).collect()]
        if objects is not None:
            wanted = keys.where(F.col("source") == EXISTING_EXPORTS).select("object_key")
            objects = objects.join(wanted, "object_key", "left_semi")
    parts = []
    if own_paths:
        parts.append(export_source.scan_export_paths(spark, own_paths))
    if objects is not None:
        parts.append(export_source.object_lines(objects, layout.export_prefix))
    if not parts:
        return
    lines = parts[0]
    for more in parts[1:]:
        lines = lines.unionByName(more)
    every_line = export_source.typed_export_rows(lines).checkpoint()
    _write_day(export_source.untyped_lines(every_line).withColumn("run_day", F.lit(from_day)), layout.export_quarantine)
    typed = every_line.where(F.col("_ok"))
    if not lake_exists and existing_exports is not None:
        known = existing_exports.where(F.col("object_key").startswith(layout.export_prefix)).select("object_key")
        top = _dates_of(typed.join(known, "object_key", "left_semi"))
        _write_index(known.join(top, "object_key", "left").withColumn("source", F.lit(EXISTING_EXPORTS)), layout)
    rows = typed.select(*SILVER_COLUMNS)
    if lake_exists:
        rows = rows.where((F.col("date") >= F.lit(from_day).cast("date")) | (F.col("date").isNull() & F.lit(undated)))
    sinks.write_partitioned_parquet(rows, layout.lake)


def _load_day():
    return F.date_format(F.to_date("LOADED_DATE"), "yyyy-MM-dd")


def _run_steps(spark: SparkSession, landed: DataFrame, companies: DataFrame, layout: Layout,
               days: list[str], curated: str, existing_exports: DataFrame | None,
               until: str | None) -> None:
    """Run the steps for ``days`` (a contiguous, ordered range) as set-based jobs.

    Each step writes one partition per day of the range in a single job, so a
    range costs the same number of jobs as one day; only the per-day exports are
    separate writes, submitted concurrently.
    """
    done = _completed(spark, layout, days, curated)
    first, last = days[0], days[-1]
    in_range = F.to_date("fetched_at").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    run_day = F.date_format(F.to_date("fetched_at"), "yyyy-MM-dd")
    parsed_pages = {}

    def page_rows(todo):
        # Archive and bronze share one parse of the pages within a run.
        key = tuple(todo)
        if key not in parsed_pages:
            pages = landed.where(in_range & run_day.isin(todo))
            parsed_pages[key] = layers.landed_to_bronze(pages, materialize=lambda df: df.checkpoint())
        return parsed_pages[key]

    for step in STEPS:
        todo = [d for d in days if (d, step) not in done]
        if todo:
            if step in ("archive", "bronze"):
                bronze, raw, rejected = page_rows(todo)
                if step == "archive":
                    _archive(raw, layout)
                else:
                    _write_day(rejected.withColumn("run_day", run_day), layout.pages_quarantine)
                    _write_day(bronze.withColumn("run_day", _load_day()), layout.bronze)
            elif step == "silver":
                bronze = _read_table(spark, layout.bronze, BRONZE_TABLE).where(F.col("run_day").isin(todo))
                _write_day(malformed_metric_rows(bronze).withColumn("run_day", _load_day()),
                           layout.silver_quarantine)
                # Rows with a malformed cell are quarantined and go no further.
                silver = layers.bronze_to_silver(bronze.where(F.size(malformed_cells()) == 0), companies, curated).withColumn(
                    "run_day", F.date_format("date", "yyyy-MM-dd")
                )
                _write_day(silver, layout.silver)
            elif step == "append":
                # Rows of a day load on that day, after every earlier day's rows, so
                # the mark before the range's first pending day decides every day.
                silver = _read_table(spark, layout.silver, SILVER_TABLE).where(F.col("run_day").isin(todo))
                increment = layers.gold_increment(silver, _batch_mark(spark, layout, todo[0]))
                _write_warehouse(increment.withColumnRenamed("run_day", "load_batch"), layout)
                _write_marks(spark, layout, todo)
            elif step == "export":
                _export_days(spark, layout, todo, days)
            elif step == "lake":
                _compact(spark, layout, existing_exports, todo[0])
            _mark_done(spark, layout, todo, curated, step)
        if step == until:
            break


def _export_days(spark: SparkSession, layout: Layout, todo: list[str], days: list[str]) -> None:
    """Export each day as the warehouse stood after that day's append, and index it."""
    warehouse = _read_table(spark, layout.warehouse, WAREHOUSE_TABLE)

    def export(day: str) -> None:
        later = [d for d in days if d > day]
        rows = warehouse.where(~F.col("load_batch").isin(later)) if later else warehouse
        exported = layers.export_rows(rows, day)
        path = sinks.write_dated_export(exported, layout.exports, layout.export_prefix, day)
        top = exported.agg(F.max("date").alias("max_date"))
        _write_index(top.select(F.lit(path).alias("object_key"), "max_date", F.lit(False).alias("undated"), F.lit(day).alias("source")), layout)

    with ThreadPoolExecutor(max_workers=min(8, len(todo))) as pool:
        list(pool.map(export, todo))


def daily_run(spark: SparkSession, landed: DataFrame, companies: DataFrame, layout: Layout,
              day, curated_at, existing_exports: DataFrame | None = None,
              until: str | None = None) -> DataFrame:
    """Run (or resume) the day; returns the rows the day appended to the warehouse.

    ``until`` stops after the named step (for staged or interrupted runs); a later
    call with the same ``day`` and ``curated_at`` resumes after the last finished
    step. ``existing_exports`` are export objects published before this
    deployment's files (``object_key, body``); the lake compacts them too.
    """
    day = str(day)
    _run_steps(spark, landed, companies, layout, [day], str(curated_at), existing_exports, until)
    return read_warehouse_batches(spark, layout, [day])


def backfill_days(spark: SparkSession, landed: DataFrame, companies: DataFrame, layout: Layout,
                  start, end, curated_at, existing_exports: DataFrame | None = None,
                  until: str | None = None) -> DataFrame:
    """Catch up every day from ``start`` to ``end`` (inclusive), in order.

    The result equals calling :func:`daily_run` for each day in turn, but every
    step runs once for the whole range; returns every row the range appended.
    """
    first, last = _as_date(start), _as_date(end)
    days = [(first + dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]
    if days:
        _run_steps(spark, landed, companies, layout, days, str(curated_at), existing_exports, until)
    return read_warehouse_batches(spark, layout, days)


def load_days(spark: SparkSession, landed: DataFrame, companies: DataFrame, layout: Layout,
              days: list[str], curated_at) -> DataFrame:
    """Load the given days of a whole history; returns the rows appended to the warehouse.

    Every day goes up to silver. Only days from that of the warehouse's first mark on can hold rows after
    it, so only these are appended, exported and compacted (the last day if there are none).
    """
    first = _read_table(spark, layout.marks, MARKS_TABLE).where(F.col("load_batch") == BASE_BATCH).agg(F.max("mark")).first()[0]
    open_days = [day for day in days if first is None or day >= first.date().isoformat()] or days[-1:]
    for some, until in ((days, "silver"), (open_days, None)):
        if some:
            _run_steps(spark, landed, companies, layout, some, str(curated_at), None, until)
    return read_warehouse_batches(spark, layout, open_days)


def read_warehouse_batches(spark: SparkSession, layout: Layout, batches) -> DataFrame:
    """Warehouse rows appended by the given batches (days)."""
    table = _read_table(spark, layout.warehouse, WAREHOUSE_TABLE)
    return table.where(F.col("load_batch").isin(list(batches))).select(*SILVER_COLUMNS)


def _as_date(d):
    return dt.date.fromisoformat(d) if isinstance(d, str) else d
