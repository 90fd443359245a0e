import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tickerlake.functions.numbers import cell_state, parse_number, parse_number_strict


def parsed(spark, cells, percent=False):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    return [r[0] for r in df.select(parse_number("c", percent)).collect()]


def test_numbers_drop_every_dot_and_read_comma_as_decimal(spark):
    assert parsed(spark, ["1.234,56", "-0,53", "12.345.678.901,00", "1.000", "1.5", " 21,68  "]) == [
        1234.56, -0.53, 12345678901.0, 1000.0, 15.0, 21.68,
    ]


def test_missing_cells_are_null(spark):
    assert parsed(spark, [None, "", "  ", "-", "nan", "NaN", " NAN "]) == [None] * 7


def test_malformed_cells_are_null_and_named_malformed(spark):
    cells = ["abc", "1,2,3", "1d", "12,34%", "#N/D", "∞", "1e5", "--1"]
    assert parsed(spark, cells) == [None] * len(cells)
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r[0] for r in df.select(cell_state("c")).collect()} == {"malformed"}


def test_percents_divide_by_100_with_or_without_sign(spark):
    assert parsed(spark, ["12,50%", "-1.250,00%", "25,00", "0,00%"], percent=True) == [
        0.125, -12.5, 0.25, 0.0,
    ]


def test_percent_with_two_signs_is_malformed(spark):
    assert parsed(spark, ["12%%", "%12"], percent=True) == [None, None]


def test_strict_parse_fails_on_malformed_text(spark):
    df = spark.createDataFrame([("1d",)], "c string")
    with pytest.raises(PySparkException):
        df.select(parse_number_strict("c", False, "c")).collect()
    ok = spark.createDataFrame([("1,5",)], "c string")
    assert ok.select(parse_number_strict(F.col("c"), False, "c")).first()[0] == 1.5
