"""Repairs given days of a stored warehouse from bronze.

The warehouse is partitioned by ``date``. Each day of the range is replaced as a whole, whatever
the high-water mark says; all other days keep their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.typing import malformed_metric_rows
from tickerlake.plans import layers
from tickerlake.schema import SILVER_COLUMNS, SILVER_SCHEMA
from tickerlake.sinks import files as sinks


def read_dated(spark: SparkSession, path: str) -> DataFrame:
    """The date-partitioned warehouse at ``path`` in the silver shape."""
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def repair_days(spark: SparkSession, warehouse: str, quarantine: str, bronze: DataFrame, companies: DataFrame,
                start: dt.date, end: dt.date, curated_at) -> DataFrame:
    """Writes the days from ``start`` to ``end`` anew and returns the repaired warehouse.

    Late loads of these days come in, rows that bronze lacks go, and a day without bronze rows ends up
    empty. Rows of bronze with malformed metrics are also listed at ``quarantine``. Repairing twice gives the same table.
    """
    loaded = F.col("LOADED_DATE")
    first, after = (F.lit(f"{day} 00:00:00").cast("timestamp_ntz") for day in (start, end + dt.timedelta(days=1)))
    late = bronze.where((loaded >= first) & (loaded < after))
    sinks.write_table(malformed_metric_rows(late), quarantine)
    sinks.write_partitioned_parquet(layers.bronze_to_silver(late, companies, curated_at), warehouse)

    date = F.col("date").between(F.lit(start), F.lit(end))
    stored = read_dated(spark, warehouse).where(date).select("date").distinct()
    gone = stored.join(late.select(F.to_date("LOADED_DATE").alias("date")).distinct(), "date", "left_anti")
    nothing = spark.createDataFrame([], SILVER_SCHEMA).drop("date")
    for row in gone.collect():
        nothing.write.mode("overwrite").parquet(f"{warehouse}/date={row['date']}")
    return read_dated(spark, warehouse)
