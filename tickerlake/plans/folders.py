"""The whole load from files: a source folder in, every layer below another folder out.

The source folder holds

* ``page_list.csv``: ``page_key, fetched_at, charset, file``, one row per page;
* the page files, under the paths that ``file`` gives;
* ``dim_empresas.csv`` and ``warehouse_facts.csv``: companies and the warehouse so far.

All three lists are UTF-8 CSV (single files or folders of part files) with ``;`` and a header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.plans import daily
from tickerlake.schema import COMPANY_SCHEMA, PAGE_LIST_SCHEMA, SILVER_SCHEMA
from tickerlake.sources.files import scan_csv_by_name


def read_listed_pages(spark: SparkSession, source: str) -> DataFrame:
    """Landed pages (``page_key, fetched_at, charset, content``) of the source folder's page list.

    A listed page whose file is missing has null content, so it is quarantined as undecodable.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    listed = scan_csv_by_name(spark, f"{source}/page_list.csv", PAGE_LIST_SCHEMA)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.html").load(source)
    named = files.select(F.substr("path", F.lit(len(root) + 2)).alias("found"), "content")
    return listed.join(named, F.col("file") == F.col("found"), "left").select("page_key", "fetched_at", "charset", "content")


def run_from_folders(spark: SparkSession, source: str, out: str, curated_at) -> DataFrame:
    """Loads every page of ``source`` and returns the rows that are new to the warehouse.

    All pages go to the raw archive, bronze and silver; those from the day of the warehouse's mark on are
    also appended, exported and compacted into the lake. Every layer, with its quarantine, lies below ``out``
    (see :class:`tickerlake.plans.daily.Layout`). Running again with the same folders resumes where the
    last run ended: it returns the same rows and adds nothing twice.
    """
    source, layout = source.rstrip("/"), daily.Layout(out)
    daily.init_warehouse(spark, layout, scan_csv_by_name(spark, f"{source}/warehouse_facts.csv", SILVER_SCHEMA))
    companies = scan_csv_by_name(spark, f"{source}/dim_empresas.csv", COMPANY_SCHEMA)
    pages = read_listed_pages(spark, source)
    days = pages.select(F.date_format("fetched_at", "yyyy-MM-dd").alias("day")).where("day IS NOT NULL").distinct()
    return daily.load_days(spark, pages, companies, layout, sorted(row["day"] for row in days.collect()), curated_at)
