"""Monthly backtests on a few made-up days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake.operators.backtest import backtest_magic_formula, metric_predictive_power
from tickerlake.schema import METRICS


def _daily(spark, rows):
    """Daily snapshots from ``(ticker, month, day, price, Ev_Ebit, ROIC)``; liquidity is 1, other metrics are null."""
    named = [(ticker, dt.date(2024, month, day), price, ev, roic) for ticker, month, day, price, ev, roic in rows]
    frame = spark.createDataFrame(named, "ticker string, date date, Cotacao double, Ev_Ebit double, ROIC double").withColumn("Liq2meses", F.lit(1.0))
    return frame.select("*", *[F.lit(None).cast("double").alias(m) for m in METRICS if m not in frame.columns])


ROWS = [
    ("A", 1, 2, 10.0, 1.0, 0.9), ("B", 1, 2, 10.0, 2.0, 0.5), ("C", 1, 3, 10.0, 1.0, 0.9),
    # February's first day has a row of B only; A's price carries forward.
    ("A", 1, 20, 20.0, 1.0, 0.9), ("B", 2, 5, 5.0, 2.0, 0.5), ("A", 2, 6, None, 9.0, 0.1),
    # No rows in March.
    ("C", 4, 1, 40.0, 1.0, 0.9),
]


def test_portfolio_holds_the_best_of_each_period_start(spark):
    got = backtest_magic_formula(_daily(spark, ROWS), k=1).orderBy("period_start").collect()
    assert [(r.period_start, r.period_end) for r in got] == [
        (dt.date(2024, 1, 2), dt.date(2024, 2, 5)), (dt.date(2024, 2, 5), dt.date(2024, 4, 1))]
    # First A alone (C is seen a day later), then A and C tie for the best score.
    assert [r.holdings for r in got] == [1, 2]
    assert [r.period_return for r in got] == pytest.approx([1.0, 1.5])
    assert [r.market_return for r in got] == pytest.approx([0.25, 1.0])
    assert [r.value for r in got] == pytest.approx([2.0, 5.0])


def test_one_month_gives_no_period(spark):
    daily = _daily(spark, ROWS[:4])
    assert backtest_magic_formula(daily).count() == 0
    assert metric_predictive_power(daily.limit(0)).count() == 0


def test_rank_correlation_ignores_increasing_functions(spark):
    rows = [(t, 1, 1, 10.0, ev, 0.5) for t, ev in zip("ABCDE", (1.0, 2.0, 2.0, 7.0, None))]
    rows += [(t, 2, 1, price, 1.0, 0.5) for t, price in zip("ABCDE", (11.0, 12.0, 15.0, 14.0, 1.0))]
    daily = _daily(spark, rows)
    got = {r.metric: (r.n, r.rank_corr) for r in metric_predictive_power(daily).collect()}
    # Ranks 1, 2.5, 2.5, 4 against 1, 2, 4, 3.
    assert got["Ev_Ebit"] == (4, pytest.approx(0.632456))
    assert got["ROIC"] == (5, None) and got["PL"] == (0, None) and len(got) == len(METRICS)
    moved = daily.withColumn("Ev_Ebit", F.exp("Ev_Ebit") - 100)
    assert {r.metric: (r.n, r.rank_corr) for r in metric_predictive_power(moved).collect()} == got
