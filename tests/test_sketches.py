"""Approximate jobs stay within their error bounds; landing keeps every page once."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tickerlake import batch
from tickerlake.operators import snapshots
from tickerlake.sources.files import read_table


def test_approx_distinct_tickers_within_five_percent(spark, odd_tables):
    est = {r.date: r.tickers for r in batch.approx_distinct_tickers_per_day(spark, odd_tables).collect()}
    clean = snapshots.clean_snapshots(read_table(spark, odd_tables, "bronze_snapshots"))
    exact = {r.date: r.n for r in clean.groupBy("date").agg(F.count_distinct("ticker").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_within_one_percent(spark, small_tables):
    got = batch.approx_metric_quantiles_per_day(spark, small_tables).collect()
    daily = batch._daily(spark, small_tables)
    values = {}
    for r in daily.collect():
        for m in ("Cotacao", "PL", "ROE"):
            if r[m] is not None:
                values.setdefault((r.date, m), []).append(r[m])
    checked = 0
    for r in got:
        vals = sorted(values.get((r.date, r.metric), []))
        if not vals:
            continue
        n = len(vals)
        assert r.n == n
        for q, v in zip((0.05, 0.25, 0.5, 0.75, 0.95), (r.p05, r.p25, r.p50, r.p75, r.p95)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
        checked += 1
    assert checked > 0


def test_heavy_hitters_hold_at_least_the_share(spark, odd_tables):
    hitters = {r.ticker: r.rows_est for r in batch.heavy_hitter_tickers(spark, odd_tables, 0.01).collect()}
    bronze = read_table(spark, odd_tables, "bronze_snapshots")
    t = snapshots.normalized_ticker("Papel")
    counts = bronze.where(t.isNotNull() & (t != "")).groupBy(t.alias("ticker")).count().collect()
    total = sum(r["count"] for r in counts)
    for r in counts:
        if r["count"] >= 0.01 * total:
            assert abs(hitters[r.ticker] - r["count"]) <= 0.001 * total
        elif r["count"] < (0.01 - 0.001) * total:
            assert r.ticker not in hitters
