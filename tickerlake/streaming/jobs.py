"""Structured Streaming versions of the ingestion and warehouse jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query resumes
where it left off. Sinks are exactly-once: either Spark's file sink, or a
``foreachBatch`` writer that stores each micro-batch under its batch id with
overwrite, so a micro-batch replayed after a failure replaces its own output
instead of adding to it.

Streams carry no watermark where every late row must count
(deduplication, daily counts): their state holds one entry per distinct key. For
the deduplication that is one entry per distinct row, which is why these queries
should run with the RocksDB state store on a cluster.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.operators import snapshots
from tickerlake.operators.incremental import high_water_mark
from tickerlake.operators.typing import malformed_metric_rows, typed_metrics
from tickerlake.plans import layers
from tickerlake.schema import BRONZE_COLUMNS, SILVER_COLUMNS, SNAPSHOT_COLUMNS


def read_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, base_path: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching a glob).

    ``folder`` may be a pattern; ``base_path`` is then the folder below which ``column=value`` folders count as columns.
    """
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch under its id; a replay overwrites the same folder."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


@contextmanager
def _kept_on_disk() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that keeps a DataFrame on the executors' disks until the block ends."""
    kept = []

    def keep(df: DataFrame) -> DataFrame:
        kept.append(df.persist(StorageLevel.DISK_ONLY))
        return kept[-1]

    try:
        yield keep
    finally:
        for df in kept:
            df.unpersist()


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_pages_to_bronze(landed: DataFrame, out: str, checkpoint: str) -> None:
    """Newly landed pages to bronze rows, rejected pages and the raw archive."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with _kept_on_disk() as keep:
            bronze, raw, rejected = layers.landed_to_bronze(batch, materialize=keep)
            _write_batch(bronze, f"{out}/bronze", batch_id)
            _write_batch(rejected, f"{out}/pages_quarantine", batch_id)
            cols = [F.col(f"`{c}`") for c in raw.columns]
            _write_batch(raw.select(*cols), f"{out}/raw_archive", batch_id)

    run_available(landed.writeStream.foreachBatch(write), checkpoint)


def stream_bronze_to_silver(bronze: DataFrame, companies: DataFrame, curated_at, out: str,
                            checkpoint: str) -> None:
    """Type bronze rows as they arrive; malformed cells go to the quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(malformed_metric_rows(batch), f"{out}/silver_quarantine", batch_id)
        _write_batch(layers.bronze_to_silver(batch, companies, curated_at), f"{out}/silver", batch_id)

    run_available(bronze.writeStream.foreachBatch(write), checkpoint)


def stream_dedupe_snapshots(bronze: DataFrame, out: str, checkpoint: str) -> None:
    """Drop repeated bronze rows however late the repeat arrives (file sink)."""
    unique = bronze.where(F.col("LOADED_DATE").isNotNull()).dropDuplicates(list(BRONZE_COLUMNS))
    run_available(unique.writeStream.format("parquet").option("path", out), checkpoint)


def _latest_version(spark: SparkSession, root: str, before: int) -> DataFrame | None:
    try:
        table = spark.read.parquet(root)
    except AnalysisException:
        return None
    versions = table.where(F.col("version") < before)
    top = versions.agg(F.max("version")).first()[0]
    if top is None:
        return None
    return versions.where(F.col("version") == top).drop("version")


def merge_into_kept(updates: DataFrame, batch_id: int, root: str, keys) -> None:
    """Upsert ``updates`` by ``keys`` into the kept table (a new version per batch).

    The version written for a batch is the previous version without the updated
    keys, plus the updates; a replayed batch rewrites the same version.
    """
    keys = list(keys)
    previous = _latest_version(updates.sparkSession, root, batch_id)
    merged = updates
    if previous is not None:
        merged = previous.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    (
        merged.withColumn("version", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(root)
    )


def read_kept(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of a kept table."""
    table = spark.read.parquet(root)
    top = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == top).drop("version")


def stream_latest_per_ticker(bronze: DataFrame, out: str, checkpoint: str) -> None:
    """Keep each ticker's newest snapshot, upserted by ticker as the stream arrives.

    The pick is a streaming aggregate whose state holds one ordering struct per
    ticker, so a late row older than the kept one never replaces it.
    """
    typed = bronze.select(
        snapshots.normalized_ticker("Papel").alias("ticker"),
        F.col("LOADED_DATE"),
        F.to_date("LOADED_DATE").alias("date"),
        *[v.alias(k) for k, v in typed_metrics().items()],
    ).where(F.col("ticker").isNotNull() & (F.col("ticker") != "") & F.col("LOADED_DATE").isNotNull())
    latest = snapshots.pick_latest(typed, ["ticker"])

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_into_kept(batch.select(*SNAPSHOT_COLUMNS), batch_id, out, ["ticker"])

    run_available(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def stream_daily_load_counts(bronze: DataFrame, out: str, checkpoint: str) -> None:
    """Running per-day rows, distinct loads and distinct tickers, late rows included.

    The state has one entry for each day, for each load of a day and for each ticker of a day. Repeats are
    combined before the shuffle, so neither a busy day nor a frequent ticker fills a task. A load or
    ticker counts in the micro-batch that sees it first: then its first and last batch time are the
    same. Each micro-batch adds a few rows per day, which :func:`daily_counts_table` sums up.
    """
    marks = F.array(
        F.struct(F.lit("rows").alias("kind"), F.lit("").alias("name")),
        F.struct(F.lit("loads").alias("kind"), F.col("LOADED_DATE").cast("string").alias("name")),
        F.struct(F.lit("tickers").alias("kind"), F.col("Papel").alias("name")),
    )
    seen = bronze.where(F.col("LOADED_DATE").isNotNull()).select(
        F.date_format("LOADED_DATE", "yyyy-MM-dd").alias("day"), F.current_timestamp().alias("at"), F.inline(marks))
    counted = seen.where(F.col("name").isNotNull()).groupBy("day", "kind", "name").agg(
        F.count("*").alias("rows"), F.min("at").alias("first"), F.max("at").alias("last"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = F.col("first") == F.col("last")
        _write_batch(batch.groupBy("day").agg(
            F.max(F.when(F.col("kind") == "rows", F.col("rows"))).alias("rows"),
            F.count_if(new & (F.col("kind") == "loads")).alias("loads"),
            F.count_if(new & (F.col("kind") == "tickers")).alias("tickers")), out, batch_id)

    run_available(counted.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def daily_counts_table(counts: DataFrame) -> DataFrame:
    """The counts of all micro-batches as one-day windows; ``rows`` is a running total, the others are additions."""
    start = F.to_timestamp_ntz(F.col("day"))
    return counts.groupBy("day").agg(
        F.max("rows").alias("rows"), F.sum("loads").alias("loads"), F.sum("tickers").alias("tickers")).select(
        start.alias("window_start"), (start + F.expr("INTERVAL 1 DAY")).alias("window_end"), "rows", "loads", "tickers")


# Batch of the rows that a warehouse holds before a stream appends to it.
BEFORE_STREAM = -1


def start_warehouse(facts: DataFrame, path: str) -> None:
    """Store existing facts as a warehouse that streams can append to."""
    _write_batch(facts.select(*SILVER_COLUMNS), path, BEFORE_STREAM)


def _first_mark(spark: SparkSession, warehouse: str, checkpoint: str) -> dt.datetime:
    """The warehouse's mark when the stream first started, saved beside its checkpoint."""
    path = f"{checkpoint.rstrip('/')}_mark"
    try:
        return spark.read.parquet(path).first()["mark"]
    except AnalysisException:
        high_water_mark(spark.read.parquet(warehouse)).coalesce(1).write.parquet(path)
        return spark.read.parquet(path).first()["mark"]


def stream_warehouse_append(bronze: DataFrame, companies: DataFrame, warehouse: str, curated_at, checkpoint: str) -> None:
    """Append typed rows past the mark to the warehouse table at ``warehouse``.

    The mark is that of the first start. A restart keeps it, so rows that arrive late are still
    appended although the warehouse has grown past them. A micro-batch that is replayed
    replaces its own rows.
    """
    mark = _first_mark(bronze.sparkSession, warehouse, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("LOADED_DATE") > F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz"))
        _write_batch(layers.bronze_to_silver(new, companies, curated_at), warehouse, batch_id)

    run_available(bronze.writeStream.foreachBatch(write), checkpoint)


def appended_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """The rows that streams have appended to the warehouse."""
    return spark.read.parquet(warehouse).where(F.col("batch_id") > BEFORE_STREAM).select(*SILVER_COLUMNS)
