from pyspark.testing import assertDataFrameEqual

from tickerlake.plans.layers import add_constant


def test_add_constant_column(spark):
    df = spark.createDataFrame([("a", "b", "c")] * 3, "col_a string, col_b string, col_c string")
    expected = spark.createDataFrame(
        [("a", "b", "c", "d")] * 3, "col_a string, col_b string, col_c string, col_d string"
    )
    assertDataFrameEqual(add_constant(df, "col_d", "d"), expected)


def test_add_constant_replaces_in_place(spark):
    df = spark.createDataFrame([("a", "x")], "col_a string, col_d string")
    out = add_constant(df, "col_a", "z")
    assert out.columns == ["col_a", "col_d"]
    assert out.first().asDict() == {"col_a": "z", "col_d": "x"}


def test_union_by_name_aligns_keeps_repeats_and_extras(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from tickerlake.plans.layers import union_by_name

    a = spark.createDataFrame([("x", 1), ("x", 1)], "k string, v long")
    b = spark.createDataFrame([(2, "y", "note")], "v long, k string, extra string")
    seed = StructType([StructField("k", StringType()), StructField("v", LongType()), StructField("w", StringType())])
    out = union_by_name([a, b], seed)
    assert out.columns == ["k", "v", "w", "extra"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("x", 1, None, None), ("x", 1, None, None), ("y", 2, None, "note")], key=str
    )
