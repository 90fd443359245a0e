"""Share splits and the market index on a few made-up days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake.operators.timeseries import market_index, split_adjusted_prices

COLUMNS = "ticker string, date date, Cotacao double, PVP double, PatrimLiq double, Liq2meses double"


def _day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_split_and_reverse_split_adjust_earlier_prices_only(spark):
    # 100 shares, then 400 (1 for 4), a day without equity, then 40 (10 to 1).
    rows = [("A", _day(0), 40.0, 2.0, 2000.0, 1.0), ("A", _day(1), 10.0, 2.0, 2000.0, 1.0), ("A", _day(2), 11.0, 2.0, None, 1.0),
            ("A", _day(3), 100.0, 2.0, 2000.0, 1.0), ("B", _day(0), 5.0, None, None, None), ("B", _day(1), None, 1.0, 1.0, 1.0)]
    got = split_adjusted_prices(spark.createDataFrame(rows, COLUMNS)).orderBy("ticker", "date").collect()
    assert [r.split_factor for r in got] == pytest.approx([1, 4, 1, 0.1, 1])
    assert [r.adjusted for r in got] == pytest.approx([100, 100, 110, 100, 5])


def test_index_carries_values_forward_and_ignores_scale(spark):
    rows = [("A", _day(0), 10.0, 1.0, 1.0, 3.0), ("B", _day(0), 20.0, 1.0, 1.0, 1.0), ("A", _day(1), 20.0, 1.0, 1.0, None),
            ("B", _day(2), 10.0, 1.0, 1.0, 0.0), ("A", _day(3), 10.0, 1.0, 1.0, 0.0), ("A", _day(4), 99.0, 1.0, 1.0, 5.0)]
    daily = spark.createDataFrame(rows, COLUMNS)
    got = market_index(daily).orderBy("date").collect()
    assert [r.members for r in got] == [0, 2, 2, 1, 0]
    assert [r.level for r in got] == pytest.approx([100, 175, 175 * 0.875, 175 * 0.875 / 2, 175 * 0.875 / 2])
    scaled = daily.withColumn("Cotacao", F.col("Cotacao") * F.when(F.col("ticker") == "A", 7.0).otherwise(1.0))
    assert [r.level for r in market_index(scaled).orderBy("date").collect()] == pytest.approx([r.level for r in got])
