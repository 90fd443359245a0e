import datetime as dt

from tests.helpers import bag
from tickerlake.schema import SILVER_SCHEMA
from tickerlake.sinks.files import write_csv
from tickerlake.sources.files import scan_csv, scan_jdbc_query, scan_jdbc_table

URL = "jdbc:derby:memory:tickerlake;create=true"


def test_jdbc_table_and_query_on_embedded_derby(spark):
    companies = spark.createDataFrame(
        [(1, "NM", "AAAA3"), (2, "MA", "BBBB4"), (3, "N1", "AAAA3")],
        "pk_empresas bigint, cod_listagem string, ticker string",
    )
    (companies.write.format("jdbc").option("url", URL).option("dbtable", "dim_empresas")
     .option("createTableColumnTypes", "cod_listagem VARCHAR(20), ticker VARCHAR(20)")
     .mode("overwrite").save())
    table = scan_jdbc_table(spark, URL, "dim_empresas", "pk_empresas", 1, 3, 2)
    assert bag(table.collect()) == bag(companies.collect())
    counted = scan_jdbc_query(spark, URL, 'SELECT "ticker", COUNT(*) AS "n" FROM dim_empresas GROUP BY "ticker"')
    assert {(r[0], r[1]) for r in counted.collect()} == {("AAAA3", 2), ("BBBB4", 1)}


def test_csv_round_trip_keeps_microseconds(spark, scratch):
    ts = dt.datetime(2024, 1, 2, 14, 5, 0, 123456)
    # Made-up row with a separator and quotes inside the text.
    row = (1, 'N;"M"', dt.date(2024, 1, 2), ts, ts, "AAAA3") + tuple(float(i) for i in range(20))
    df = spark.createDataFrame([row, row], SILVER_SCHEMA)
    write_csv(df, f"{scratch}/silver")
    assert bag(scan_csv(spark, f"{scratch}/silver", SILVER_SCHEMA).collect()) == bag([row, row])
