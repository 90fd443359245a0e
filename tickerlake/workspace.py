"""Where jobs write their tables when the caller gives no path.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``,
never a machine-local temporary folder, so a lost executor's output can be
recomputed and read by any other executor. Each run takes a fresh folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a network file system) before running jobs"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tickerlake/{job}/{uuid.uuid4().hex}"
