"""Repairing days of the warehouse and completing the star schema."""

import datetime as dt
from collections import defaultdict

import pytest

from tests.helpers import bag
from tickerlake import batch
from tickerlake.operators.warehouse import skipped_loads_report
from tickerlake.plans.repair import repair_days
from tickerlake.schema import SILVER_COLUMNS, SILVER_SCHEMA, STAR_FACT_COLUMNS, UNKNOWN_COMPANY_KEY
from tickerlake.sinks.files import write_partitioned_parquet
from tickerlake.sources.files import read_table


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_repaired_month_equals_bronze_and_the_rest_stays(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = batch.repair_days(spark, tables)
    facts = read_table(spark, tables, "warehouse_facts").select(*SILVER_COLUMNS).collect()
    end = max(r.date for r in facts)
    start = end.replace(day=1)
    silver = batch.bronze_to_silver(spark, tables).collect()
    expected = [r for r in facts if not start <= r.date <= end] + [r for r in silver if r.date and start <= r.date <= end]
    assert got.columns == list(SILVER_COLUMNS) and bag(got.collect()) == bag(expected)
    skipped = skipped_loads_report(read_table(spark, tables, "bronze_snapshots"), got).collect()
    assert not [r for r in skipped if start <= r.LOADED_DATE.date() <= end]


def test_a_day_without_bronze_rows_is_emptied_and_repairs_repeat(spark, small_tables, scratch):
    row = [7, "NM", dt.date(2020, 1, 2), dt.datetime(2020, 1, 2, 9), dt.datetime(2020, 1, 3), "GONE3", *[1.0] * 20]
    other = [*row[:2], dt.date(2020, 2, 2), dt.datetime(2020, 2, 2, 9), *row[4:]]
    write_partitioned_parquet(spark.createDataFrame([row, row, other], SILVER_SCHEMA), f"{scratch}/warehouse")
    bronze, companies = (read_table(spark, small_tables, name) for name in ("bronze_snapshots", "dim_empresas"))
    for _ in range(2):
        kept = repair_days(spark, f"{scratch}/warehouse", f"{scratch}/bad", bronze, companies, dt.date(2020, 1, 1), dt.date(2020, 1, 31), "2025-01-01")
        assert [r.date for r in kept.collect()] == [dt.date(2020, 2, 2)]


def _ticker(text):
    return None if text is None else text.strip(" \t\r\n\f\v").upper()


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_every_fact_finds_its_company_and_day(spark, request, folder):
    tables = request.getfixturevalue(folder)
    facts, companies, calendar, stocks = (read_table(spark, tables, n).collect() for n in (
        "warehouse_facts", "dim_empresas", "dim_calendario", "dim_stocks"))
    best, newest, used = {}, {}, {r.pk_empresas for r in companies} | {r.fk_empresas for r in facts}
    for r in sorted(companies, key=lambda r: r.pk_empresas):
        best.setdefault(_ticker(r.ticker), (r.pk_empresas, r.cod_listagem))
    for r in sorted(stocks, key=lambda r: (r.LOADED_DATE, r.cod_listagem is not None, r.cod_listagem or "")):
        newest[_ticker(r.ticker)] = r.cod_listagem
    days = {r.data: r.pk_calendario for r in sorted(calendar, key=lambda r: -r.pk_calendario)}
    got = batch.complete_star_schema(spark, tables)
    assert got.columns == list(STAR_FACT_COLUMNS)
    rows = got.collect()
    added = defaultdict(set)
    for r in rows:
        if r.fk_empresas not in used:
            added[_ticker(r.Papel)].add(r.fk_empresas)
    assert all(len(keys) == 1 for keys in added.values()) and len({k for keys in added.values() for k in keys}) == len(added)
    expected = []
    for r in facts:
        key, segment, ticker = r.fk_empresas, r.cod_listagem, _ticker(r.Papel)
        if key == UNKNOWN_COMPANY_KEY and ticker:
            key, segment = best.get(ticker) or (min(added[ticker]), newest.get(ticker))
        expected.append((key, days.get(r.date, int(r.date.strftime("%Y%m%d"))), segment, *[r[c] for c in SILVER_COLUMNS[2:]]))
    assert bag(rows) == bag(expected)
    assert all(r.fk_empresas != UNKNOWN_COMPANY_KEY or not _ticker(r.Papel) for r in rows)
