"""Table sources: Parquet tables, headered semicolon CSV and JDBC databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.sinks.files import DATE_FORMAT, TIMESTAMP_READ_FORMAT


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headered semicolon CSV read with an explicit schema.

    The header is checked against the schema's names (``enforceSchema`` off), so a
    file whose columns moved fails instead of silently swapping values; timestamps
    may carry up to six fraction digits or none. Quoted text may hold line breaks.
    """
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("escape", '"')
        .option("timestampNTZFormat", TIMESTAMP_READ_FORMAT)
        .option("timestampFormat", TIMESTAMP_READ_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .csv(path)
    )


def scan_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headered semicolon CSV whose columns may stand in any order.

    Columns of ``schema`` that the file lacks are null, others are ignored. An empty field, quoted or
    not, is null; all other text comes back unchanged, with its spaces, quotes, separators and line breaks.
    Text that is no value of its column's type fails the read.
    """
    table = (spark.read.option("sep", ";").option("header", "true").option("escape", '"').option("multiLine", "true")
             .option("maxCharsPerColumn", "-1").csv(path))
    return table.select(*[(F.col(f"`{f.name}`") if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in schema.fields])


def scan_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                    **options) -> DataFrame:
    """A whole database table; large tables are read in parallel ranges of a column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def scan_jdbc_query(spark: SparkSession, url: str, query: str, **options) -> DataFrame:
    """The result of a query run inside the database (aggregates and joins stay there)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
