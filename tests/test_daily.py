"""The daily run: restarts, reruns and backfills leave the same tables as clean runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tickerlake.plans import daily
from tickerlake.sources.files import read_table

CURATED = "2025-01-01 00:00:00"


def _inputs(spark, tables):
    return (read_table(spark, tables, "landed_pages"), read_table(spark, tables, "dim_empresas"),
            read_table(spark, tables, "warehouse_facts"), read_table(spark, tables, "export_objects"))


def _deploy(spark, tables, root):
    landed, companies, facts, exports = _inputs(spark, tables)
    layout = daily.Layout(root)
    daily.init_warehouse(spark, layout, facts)
    return layout, landed, companies, exports


def _state(spark, layout):
    warehouse = bag(spark.read.parquet(layout.warehouse).collect())
    lake = bag(spark.read.parquet(layout.lake).collect())
    exports = bag(spark.read.text(f"{layout.exports}/*").collect())
    archive = bag(spark.read.option("sep", ";").option("header", "true").csv(layout.raw_archive).collect())
    return warehouse, lake, exports, archive


def _days(landed):
    return sorted({r[0] for r in landed.select(F.to_date("fetched_at")).distinct().collect()})


@pytest.mark.parametrize("stop_after", ["bronze", "append", "export"])
def test_restart_after_any_step_equals_one_clean_run(spark, small_tables, scratch, stop_after):
    layout, landed, companies, exports = _deploy(spark, small_tables, f"{scratch}/clean")
    day = _days(landed)[-1].isoformat()
    clean_rows = bag(daily.daily_run(spark, landed, companies, layout, day, CURATED, exports).collect())
    clean_state = _state(spark, layout)

    again, *_ = _deploy(spark, small_tables, f"{scratch}/restarted")
    daily.daily_run(spark, landed, companies, again, day, CURATED, exports, until=stop_after)
    rows = bag(daily.daily_run(spark, landed, companies, again, day, CURATED, exports).collect())
    assert rows == clean_rows
    assert _state(spark, again) == clean_state


def test_rerun_appends_nothing_and_keeps_other_days(spark, small_tables, scratch):
    layout, landed, companies, exports = _deploy(spark, small_tables, scratch)
    days = [d.isoformat() for d in _days(landed)[-2:]]
    for d in days:
        daily.daily_run(spark, landed, companies, layout, d, CURATED, exports)
    before = _state(spark, layout)
    daily.daily_run(spark, landed, companies, layout, days[0], CURATED, exports)
    # A fresh run log forces every step of the first day to run again.
    layout_again = daily.Layout(layout.root)
    spark.createDataFrame([], daily.RUN_LOG).write.mode("overwrite").parquet(layout_again.run_log)
    daily.daily_run(spark, landed, companies, layout_again, days[0], CURATED, exports)
    after = _state(spark, layout)
    assert after[0] == before[0] and after[1] == before[1] and after[3] == before[3]


def test_backfill_equals_daily_runs_in_order(spark, small_tables, scratch):
    layout, landed, companies, exports = _deploy(spark, small_tables, f"{scratch}/backfill")
    days = _days(landed)
    start, end = days[-1] - dt.timedelta(days=2), days[-1] + dt.timedelta(days=1)
    got = bag(daily.backfill_days(spark, landed, companies, layout, start, end, CURATED, exports).collect())

    seq, *_ = _deploy(spark, small_tables, f"{scratch}/sequential")
    rows = []
    d = start
    while d <= end:
        rows += daily.daily_run(spark, landed, companies, seq, d.isoformat(), CURATED, exports).collect()
        d += dt.timedelta(days=1)
    assert got == bag(rows)
    assert _state(spark, layout) == _state(spark, seq)


def test_export_index_records_each_exports_greatest_date(spark, small_tables, scratch):
    from tests.test_exports import expected_lake
    from tickerlake.plans.daily import EXISTING_EXPORTS, EXPORT_INDEX, _read_table

    layout, landed, companies, exports = _deploy(spark, small_tables, scratch)
    day = _days(landed)[-1].isoformat()
    daily.daily_run(spark, landed, companies, layout, day, CURATED, exports)
    index = {r.object_key: (r.max_date, r.source) for r in _read_table(spark, layout.export_index, EXPORT_INDEX).collect()}
    own = [k for k, (_, src) in index.items() if src == day]
    assert len(own) == 1
    rows = spark.read.parquet(layout.warehouse).where(F.col("date") >= day)
    assert index[own[0]][0] == rows.agg(F.max("date")).first()[0]
    existing = {k: v for k, (v, src) in index.items() if src == EXISTING_EXPORTS}
    keys = [r.object_key for r in exports.where(F.col("object_key").startswith("raw-data/fato_acoes_")).collect()]
    assert sorted(existing) == sorted(keys)
    assert max(d for d in existing.values() if d) == max(r[2] for r in expected_lake(small_tables) if r[2])


def test_export_lines_that_fail_typing_are_quarantined(spark, small_tables, scratch):
    layout, landed, companies, exports = _deploy(spark, small_tables, scratch)
    header = F.substring_index("body", "\n", 1)
    # A made-up export whose only line has no numbers where numbers belong.
    broken = exports.where(F.col("object_key").startswith(layout.export_prefix)).limit(1).withColumn(
        "body", F.concat(header, F.lit("\n" + "x;" * 30))).withColumn("object_key", F.lit(f"{layout.export_prefix}_broken.csv"))
    day = _days(landed)[-1].isoformat()
    daily.daily_run(spark, landed, companies, layout, day, CURATED, exports.unionByName(broken))
    found = spark.read.parquet(layout.export_quarantine).where(F.col("object_key").endswith("_broken.csv")).collect()
    assert [(r.line, r.reason) for r in found] == [("x;" * 30, "typing_failed")]
