import datetime as dt

from pyspark.sql import functions as F

from tickerlake import batch
from tickerlake.operators.incremental import (
    filter_after_high_water,
    filter_from_day,
    latest_loads,
    previous_load,
)
from tickerlake.plans import layers

MARK = dt.datetime(2024, 5, 1, 14, 0, 0, 500000)


def _times(spark, values):
    return spark.createDataFrame([(v,) for v in values], "LOADED_DATE timestamp_ntz")


def test_strictly_after_the_mark(spark):
    rows = _times(spark, [MARK - dt.timedelta(seconds=1), MARK, MARK + dt.timedelta(microseconds=1), None])
    got = filter_after_high_water(rows, _times(spark, [MARK, None])).collect()
    assert [r.LOADED_DATE for r in got] == [MARK + dt.timedelta(microseconds=1)]


def test_empty_or_missing_target_falls_back_to_floor(spark):
    rows = _times(spark, [dt.datetime(1899, 12, 31), dt.datetime(1950, 1, 1), None])
    for target in (None, _times(spark, [])):
        assert [r.LOADED_DATE for r in filter_after_high_water(rows, target).collect()] == [dt.datetime(1950, 1, 1)]


def test_previous_load_cases(spark):
    t1, t2, t3 = (dt.datetime(2024, 1, d, 14) for d in (1, 2, 3))
    assert previous_load(_times(spark, [t1, t2, t3, t3, None])).first()[0] == t2
    assert previous_load(_times(spark, [t1])).first()[0] == t1
    assert previous_load(_times(spark, [])).first()[0] == dt.datetime(1900, 1, 1)
    assert [r[0] for r in latest_loads(_times(spark, [t1, t2, t3, t3])).collect()] == [t3, t2]


def test_day_filter_is_inclusive_and_keeps_future(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3)] + [(None,)], "date date")
    got = sorted(r.date for r in filter_from_day(days, "2024-01-02").collect())
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]


def test_second_increment_after_append_is_empty(spark, small_tables):
    silver = batch._silver(spark, small_tables)
    warehouse = spark.read.parquet(f"{small_tables}/warehouse_facts.parquet")
    increment = layers.gold_increment(silver, warehouse)
    assert increment.count() > 0
    appended = warehouse.unionByName(increment)
    assert layers.gold_increment(silver, appended).count() == 0


def test_unique_dimension_keys_keep_row_count(spark, small_tables):
    bronze = spark.read.parquet(f"{small_tables}/bronze_snapshots.parquet")
    companies = spark.read.parquet(f"{small_tables}/dim_empresas.parquet").dropDuplicates(["ticker"])
    silver = layers.bronze_to_silver(bronze, companies, "2025-01-01 00:00:00")
    assert silver.count() == bronze.count()
    unknown = silver.where(F.col("fk_empresas") == 999999)
    assert unknown.where(F.col("cod_listagem").isNotNull()).count() == 0
