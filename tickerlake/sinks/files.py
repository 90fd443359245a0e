"""File sinks: semicolon CSV, dated exports, day archives and the Parquet lake.

Every timestamp is written with six fraction digits so that a round trip keeps
microseconds (a truncated warehouse mark would make the next increment reload the
last batch). Day-partitioned sinks use dynamic partition overwrite: a rerun
replaces the days it writes and leaves every other day alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMESTAMP_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_FORMAT = "yyyy-MM-dd"
EXPORT_FILE_ROWS = 100_000


def _csv_writer(df: DataFrame, mode: str = "overwrite"):
    """Text keeps its outer spaces, quotes, separators and line breaks; an empty field is null."""
    return (
        df.write.mode(mode)
        .option("sep", ";")
        .option("header", "true")
        .option("timestampNTZFormat", TIMESTAMP_WRITE_FORMAT)
        .option("timestampFormat", TIMESTAMP_WRITE_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("escape", "\"")
        .option("escapeQuotes", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a headered semicolon CSV of ``df``."""
    _csv_writer(df).csv(path)


def write_dated_export(df: DataFrame, root: str, prefix: str, day) -> str:
    """Publish ``df`` as the CSV export of ``day`` under ``root/prefix<day>``.

    A rerun for the same day replaces that export only. Files are kept small enough to be
    read one at a time, since their text may hold line breaks. Returns the export path.
    """
    path = f"{root.rstrip('/')}/{prefix}{day}"
    _csv_writer(df).option("maxRecordsPerFile", EXPORT_FILE_ROWS).csv(path)
    return path


def archive_snapshot(raw: DataFrame, root: str, day_column: str = "snapshot_date") -> None:
    """Keep one CSV copy of raw rows per day; a same-day rerun replaces that day only."""
    (
        _csv_writer(raw.hint("rebalance", day_column))
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .csv(root)
    )


def write_partitioned_parquet(df: DataFrame, path: str, column: str = "date") -> None:
    """Write a Parquet lake partitioned by ``column``, replacing only the written days.

    Rows are rebalanced by day first, so each day lands in few files; adaptive
    execution splits a heavy day over several tasks instead of one.
    """
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``; existing files are untouched."""
    df.write.mode("append").parquet(path)


def write_page_snapshot(pages: DataFrame, path: str) -> None:
    """Store the decoded page text table, replacing the previous snapshot."""
    write_table(pages.select("page_key", "fetched_at", "html"), path)


def with_day_label(df: DataFrame, source: str, name: str = "snapshot_date") -> DataFrame:
    """Add ``yyyy-MM-dd`` text of ``source`` for snapshot and export names."""
    return df.withColumn(name, F.date_format(F.col(source), DATE_FORMAT))
