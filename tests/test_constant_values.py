"""Jobs on valid data without variance, and cells with line breaks or very long text."""

import datetime as dt

from pyspark.sql import functions as F
from tickerlake.functions.numbers import parse_number
from tickerlake.operators.timeseries import price_trend_slope
from tickerlake.sources.exports import _FIELD_PATTERN


def test_trend_of_a_constant_price(spark):
    rows = [("ABCD3", dt.date(2024, 1, day), 10.0) for day in (1, 2)]
    daily = spark.createDataFrame(rows, "ticker string, date date, Cotacao double")
    row = price_trend_slope(daily, "2024-01-01", "2024-01-31").first()
    assert (row["slope"], row["r2"], row["observations"]) == (0.0, None, 2)


def test_number_with_a_final_line_break_is_malformed(spark):
    row = spark.range(1).select(parse_number(F.lit("12,5\n")).alias("bad"), parse_number(F.lit("12,5")).alias("good")).first()
    assert (row["bad"], row["good"]) == (None, 12.5)


def test_long_quoted_field(spark):
    line = ';"' + "a" * 200_000 + '";b'
    found = spark.createDataFrame([(line,)], "line string").select(F.regexp_extract_all("line", F.lit(_FIELD_PATTERN), 1)).first()[0]
    assert [len(field) for field in found] == [200_002, 1]
