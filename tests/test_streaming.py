"""Streams stopped and restarted from their checkpoint neither lose nor repeat rows."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tickerlake import batch
from tickerlake.operators import snapshots
from tickerlake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, PAGE_HEADERS
from tickerlake.sources.files import read_table
from tickerlake.streaming import jobs


def _split_bronze(small_tables, folder, parts=3):
    """Spread the bronze table over several files, later parts holding older rows too."""
    table = pq.read_table(f"{small_tables}/bronze_snapshots.parquet")
    n = table.num_rows
    step = (n + parts - 1) // parts
    return [table.slice(i * step, step) for i in range(parts)], folder


def _land(chunk, folder, i):
    pq.write_table(chunk, f"{folder}/part-{i:03d}.parquet")


def test_warehouse_append_restart_neither_loses_nor_repeats(spark, small_tables, scratch):
    chunks, folder = _split_bronze(small_tables, f"{scratch}/in")
    os.makedirs(folder)
    companies = read_table(spark, small_tables, "dim_empresas")
    facts = read_table(spark, small_tables, "warehouse_facts")
    jobs.start_warehouse(facts, f"{scratch}/warehouse")
    # Newest rows first: all that follow are older than the mark that the grown warehouse has.
    for i, chunk in enumerate(reversed(chunks)):
        _land(chunk, folder, i)
        stream = jobs.read_stream(spark, folder, BRONZE_SCHEMA)
        jobs.stream_warehouse_append(stream, companies, f"{scratch}/warehouse", "2025-01-01 00:00:00", f"{scratch}/ck")
    new = bag(batch.gold_increment(spark, small_tables).collect())
    assert bag(jobs.appended_rows(spark, f"{scratch}/warehouse").collect()) == new
    assert bag(spark.read.parquet(f"{scratch}/warehouse").select(*facts.columns).collect()) == bag(facts.collect()) + new


def test_latest_per_ticker_and_dedupe_restart(spark, small_tables, scratch):
    chunks, folder = _split_bronze(small_tables, f"{scratch}/in")
    os.makedirs(folder)
    # Repeat the first chunk at the end: late repeats of rows seen long ago.
    for i, chunk in enumerate(chunks + chunks[:1]):
        _land(chunk, folder, i)
        jobs.stream_latest_per_ticker(jobs.read_stream(spark, folder, BRONZE_SCHEMA),
                                      f"{scratch}/latest", f"{scratch}/ck_latest")
        jobs.stream_dedupe_snapshots(jobs.read_stream(spark, folder, BRONZE_SCHEMA),
                                     f"{scratch}/dedupe", f"{scratch}/ck_dedupe")
        jobs.stream_daily_load_counts(jobs.read_stream(spark, folder, BRONZE_SCHEMA),
                                      f"{scratch}/counts", f"{scratch}/ck_counts")
    bronze = read_table(spark, small_tables, "bronze_snapshots")
    expected_latest = snapshots.latest_snapshot_per_ticker(snapshots.clean_snapshots(bronze))
    assert bag(jobs.read_kept(spark, f"{scratch}/latest").collect()) == bag(expected_latest.collect())
    expected_unique = bronze.where(F.col("LOADED_DATE").isNotNull()).distinct()
    assert bag(spark.read.parquet(f"{scratch}/dedupe").collect()) == bag(expected_unique.collect())
    counts = jobs.daily_counts_table(spark.read.parquet(f"{scratch}/counts"))
    doubled = bronze.unionByName(spark.createDataFrame(chunks[0].to_pylist(), BRONZE_SCHEMA))
    expected_counts = doubled.where(F.col("LOADED_DATE").isNotNull()).groupBy(
        F.to_timestamp_ntz(F.date_format("LOADED_DATE", "yyyy-MM-dd")).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("LOADED_DATE").alias("loads"),
          F.count_distinct("Papel").alias("tickers"))
    assert bag(counts.select("window_start", "rows", "loads", "tickers").collect()) == bag(expected_counts.collect())


@pytest.fixture(scope="module")
def tables_in_folders(spark, tmp_path_factory):
    """Made-up snapshots, pages and companies; each table is a folder of several files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    loads = [dt.datetime(2024, 3, day, 18) for day in (1, 4, 5)] + [None]
    rows = [(f"ABC{i % 7}3", *["1,5"] * (len(BRONZE_COLUMNS) - 2), loads[i % 4]) for i in range(60)]
    cells = "".join(f"<td>{cell}</td>" for cell in ["ABCD3", *["2,5"] * 20])
    heads = "".join(f"<th>{head}</th>" for head in PAGE_HEADERS)
    page = f"<table id='resultado'><thead><tr>{heads}</tr></thead><tbody><tr>{cells}</tr></tbody></table>".encode()
    tables = {
        "bronze_snapshots": spark.createDataFrame(rows, BRONZE_SCHEMA),
        "landed_pages": spark.createDataFrame([(f"landing/{i}", loads[i % 3], "utf-8", bytearray(page)) for i in range(9)],
                                              "page_key string, fetched_at timestamp_ntz, charset string, content binary"),
        "dim_empresas": spark.createDataFrame([(1, "NM", "ABC13"), (2, "N1", "ABC23")], "pk_empresas long, cod_listagem string, ticker string"),
    }
    for name, table in tables.items():
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _same_rows(stream, expected):
    rows = bag(expected.collect())
    assert rows and bag(stream.select(*expected.columns).collect()) == rows


def test_bronze_to_silver_of_a_table_folder(spark, tables_in_folders):
    _same_rows(batch.stream_bronze_to_silver(spark, tables_in_folders), batch.bronze_to_silver(spark, tables_in_folders))


def test_daily_counts_of_a_table_folder(spark, tables_in_folders):
    counts = batch.stream_daily_load_counts(spark, tables_in_folders).orderBy("window_start").collect()
    assert [(r["window_start"], r["rows"], r["loads"], r["tickers"]) for r in counts] == [
        (dt.datetime(2024, 3, day), 15, 1, 7) for day in (1, 4, 5)]


def test_deduplication_of_a_table_folder(spark, tables_in_folders):
    bronze = read_table(spark, tables_in_folders, "bronze_snapshots")
    _same_rows(batch.stream_dedupe_snapshots(spark, tables_in_folders), bronze.where(F.col("LOADED_DATE").isNotNull()).distinct())


def test_latest_per_ticker_of_a_table_folder(spark, tables_in_folders):
    _same_rows(batch.stream_latest_per_ticker(spark, tables_in_folders), batch.latest_snapshot_per_ticker(spark, tables_in_folders))


def test_pages_to_bronze_of_a_table_folder(spark, tables_in_folders):
    _same_rows(batch.stream_pages_to_bronze(spark, tables_in_folders), batch.pages_to_bronze(spark, tables_in_folders))


def test_pages_of_a_batch_are_parsed_once(spark, small_tables, monkeypatch):
    plans, write = [], jobs._write_batch

    def noted(df, path, batch_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, path, batch_id)

    monkeypatch.setattr(jobs, "_write_batch", noted)
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    batch.stream_pages_to_bronze(spark, small_tables)
    assert len(plans) == 3 and all("InMemoryRelation" in plan for plan in plans)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before
