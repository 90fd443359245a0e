"""Column dictionary and layer schemas of the stock-fundamentals lake.

One place drives renaming, parsing and every layer's shape, so a change to the
screener page is made here once.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 20 metric columns, in the order every layer stores them.
METRICS: tuple[str, ...] = (
    "Cotacao", "PL", "PVP", "PSR", "DivYield", "P_Ativo", "P_CapitalGiro", "P_Ebit",
    "P_Ativ_Circ_Liq", "Ev_Ebit", "Ev_Ebitda", "Mrg_Ebit", "MrgLiq", "LiqCorr", "ROIC",
    "ROE", "Liq2meses", "PatrimLiq", "DivBrutaPatrimonio", "CrescReceita5anos",
)

# Metrics published as percents ("12,50%"); they are stored as fractions (0.125).
PERCENT_METRICS: frozenset[str] = frozenset(
    {"DivYield", "Mrg_Ebit", "MrgLiq", "ROIC", "ROE", "CrescReceita5anos"}
)

# Screener page header text -> bronze column name, in page order.
HEADER_TO_COLUMN: dict[str, str] = {
    "Papel": "Papel",
    "Cotação": "Cotacao",
    "P/L": "PL",
    "P/VP": "PVP",
    "PSR": "PSR",
    "Div.Yield": "DivYield",
    "P/Ativo": "P_Ativo",
    "P/Cap.Giro": "P_CapitalGiro",
    "P/EBIT": "P_Ebit",
    "P/Ativ Circ.Liq": "P_Ativ_Circ_Liq",
    "EV/EBIT": "Ev_Ebit",
    "EV/EBITDA": "Ev_Ebitda",
    "Mrg Ebit": "Mrg_Ebit",
    "Mrg. Líq.": "MrgLiq",
    "Liq. Corr.": "LiqCorr",
    "ROIC": "ROIC",
    "ROE": "ROE",
    "Liq.2meses": "Liq2meses",
    "Patrim. Líq": "PatrimLiq",
    "Dív.Brut/ Patrim.": "DivBrutaPatrimonio",
    "Cresc. Rec.5a": "CrescReceita5anos",
}

PAGE_HEADERS: tuple[str, ...] = tuple(HEADER_TO_COLUMN)

# Fact key for a ticker that no company row matches.
UNKNOWN_COMPANY_KEY = 999999

# High-water mark of an empty warehouse.
FLOOR_MARK = "1900-01-01 00:00:00"

# Result table id on the screener page.
RESULT_TABLE_ID = "resultado"

# Object-key prefix of the daily exports.
EXPORT_PREFIX = "raw-data/fato_acoes_"


def _fields(names, data_type):
    return [StructField(n, data_type, True) for n in names]


BRONZE_SCHEMA = StructType(
    [StructField("Papel", StringType(), True)]
    + _fields(METRICS, StringType())
    + [StructField("LOADED_DATE", TimestampNTZType(), True)]
)

SILVER_SCHEMA = StructType(
    [
        StructField("fk_empresas", LongType(), True),
        StructField("cod_listagem", StringType(), True),
        StructField("date", DateType(), True),
        StructField("LOADED_DATE", TimestampNTZType(), True),
        StructField("silver_timestamp", TimestampNTZType(), True),
        StructField("Papel", StringType(), True),
    ]
    + _fields(METRICS, DoubleType())
)

SILVER_COLUMNS: tuple[str, ...] = tuple(SILVER_SCHEMA.fieldNames())

STAR_FACT_COLUMNS: tuple[str, ...] = (
    ("fk_empresas", "pk_calendario") + SILVER_COLUMNS[1:]
)

SNAPSHOT_COLUMNS: tuple[str, ...] = ("ticker", "LOADED_DATE", "date") + METRICS

BRONZE_COLUMNS: tuple[str, ...] = tuple(BRONZE_SCHEMA.fieldNames())

LANDED_PAGE_SCHEMA = StructType(
    [
        StructField("page_key", StringType(), False),
        StructField("fetched_at", TimestampNTZType(), False),
        StructField("charset", StringType(), True),
        StructField("content", BinaryType(), False),
    ]
)

# The lists of a source folder.
PAGE_LIST_SCHEMA = StructType(
    [
        StructField("page_key", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("charset", StringType()),
        StructField("file", StringType()),
    ]
)

COMPANY_SCHEMA = StructType(
    [
        StructField("pk_empresas", LongType()),
        StructField("cod_listagem", StringType()),
        StructField("ticker", StringType()),
    ]
)
