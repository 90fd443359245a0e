"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.workspace import run_folder


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files when they end.

    Spark otherwise keeps these files until its driver happens to collect garbage, so
    the shuffles of a job of many steps pile up on the workers' disks.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back.

    This cuts the lineage, so a lost executor costs no recomputation, and Spark knows
    the table's size, so it broadcasts the table in joins only when it is small.
    """
    return _written(df, run_folder(df.sparkSession, name))


def broadcast_if_small(keys: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``keys``, a stored table of one number a row, marked for a broadcast join if it has at most ``most`` rows.

    Two million numbers take 16 MB. A longer table is joined by a shuffle.
    """
    return F.broadcast(keys) if keys.count() <= most else keys


class Scratch:
    """The intermediate tables of one run, in a new folder of their own.

    A table is dropped once its successors are written, so a long run needs no more disk
    than its largest step. Tables that the returned result still reads are left in place.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.made = set()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written under ``name`` and read back, as :func:`stored` does."""
        self.made.add(name)
        return _written(df, f"{self.folder}/{name}")

    def finish(self, df: DataFrame) -> DataFrame:
        """The stored result of the run; all other tables are deleted."""
        result = self.store("result", df)
        self.drop(*self.made - {"result"})
        return result

    def drop(self, *names: str) -> None:
        """Deletes tables that this run stored."""
        for name in self.made.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.made.remove(name)
