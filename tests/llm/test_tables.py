"""Intermediate tables leave nothing behind but themselves."""

import time

from pyspark.sql import functions as F

from tickerlake.llm.components import components
from tickerlake.llm.tables import stored


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_shuffle_files_are_deleted_with_their_query(spark):
    before = _shuffle_files(spark)
    links = stored(spark.range(1, 50).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).repartition(4, "a"), "links")
    found = components(links)
    for _ in range(50):  # files are deleted in the background
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert found.where("component = 0").count() == 50
