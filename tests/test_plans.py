"""Physical plans: no Python in the hot paths, broadcast lookups, pushed filters."""

from tickerlake import batch
from tickerlake.plans import layers
from tickerlake.sources.files import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_has_no_python_and_broadcasts_the_dimension(spark, small_tables):
    p = plan(batch._silver(spark, small_tables))
    assert "BroadcastHashJoin" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_page_extraction_has_no_python(spark, small_tables):
    bronze, _, _ = layers.landed_to_bronze(read_table(spark, small_tables, "landed_pages"))
    p = plan(bronze)
    assert "Python" not in p and "ArrowEval" not in p


def test_rows_of_materialized_pages_are_not_split_again(spark, small_tables):
    bronze, raw, _ = layers.landed_to_bronze(read_table(spark, small_tables, "landed_pages"), materialize=lambda df: df.checkpoint())
    assert not any(word in plan(df) for df in (bronze, raw) for word in ("regexp", "split(", "array_position"))


def test_export_filter_prunes_lake_partitions(spark, small_tables, scratch):
    from tickerlake.sinks.files import write_partitioned_parquet

    lake = f"{scratch}/lake"
    write_partitioned_parquet(batch.compact_exports(spark, small_tables), lake)
    p = plan(layers.export_rows(spark.read.parquet(lake), "2024-10-01"))
    assert "PartitionFilters: [isnotnull(date" in p and "2024-10-01" in p


def test_latest_pick_is_an_aggregate_not_a_window(spark, small_tables):
    p = plan(batch.latest_snapshot_per_ticker(spark, small_tables))
    assert "Window" not in p
    assert "Partial" in p or "partial" in p


def test_column_pruning_reaches_the_scan(spark, small_tables):
    p = plan(batch.distinct_loads(spark, small_tables))
    assert "ReadSchema: struct<Papel:string,LOADED_DATE:timestamp_ntz>" in p


def test_daily_export_prunes_warehouse_dates_and_mark_skips_the_warehouse(spark, small_tables, scratch):
    from tickerlake.plans import daily

    layout = daily.Layout(scratch)
    daily.init_warehouse(spark, layout, read_table(spark, small_tables, "warehouse_facts"))
    p = plan(layers.export_rows(daily.read_warehouse(spark, layout), "2024-10-01"))
    assert "PartitionFilters: [isnotnull(date" in p
    mark_plan = plan(daily._batch_mark(spark, layout, "2024-10-01"))
    assert "_marks" in mark_plan and "warehouse" not in mark_plan.replace("_marks", "")
