"""Dimension lookups: company key, calendar key and the stock-list join.

All three are single-key left outer equi-joins that keep SQL null semantics (a null
key matches nothing) and do not deduplicate the dimension, so a repeated dimension
key repeats fact rows. The dimension is projected to its key and the columns it
contributes before the join.

Adaptive execution picks the join by measured size: a small dimension is broadcast,
otherwise skewed partitions are split (one blue-chip ticker holds a large share of the
fact rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.schema import UNKNOWN_COMPANY_KEY

def _left_lookup(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str) -> DataFrame:
    return fact.join(dim, fact_key == dim[dim_key], "left").drop(dim[dim_key])


def lookup_company(bronze: DataFrame, companies: DataFrame) -> DataFrame:
    """Adds ``fk_empresas`` and ``cod_listagem`` on ``Papel = ticker`` (exact match).

    Unmatched and null tickers keep their row with the unknown-company key 999999
    and a null segment.
    """
    dim = companies.select(
        F.col("ticker").alias("_dim_ticker"),
        F.col("pk_empresas").cast("long").alias("fk_empresas"),
        F.col("cod_listagem").cast("string").alias("cod_listagem"),
    )
    joined = _left_lookup(bronze, dim, bronze["Papel"], "_dim_ticker")
    return fill_unknown_key(joined, "fk_empresas")


def fill_unknown_key(df: DataFrame, key: str, sentinel: int = UNKNOWN_COMPANY_KEY) -> DataFrame:
    """Replace a missing foreign key with the sentinel, as a long."""
    return df.withColumn(key, F.coalesce(F.col(key), F.lit(sentinel)).cast("long"))


def lookup_calendar(silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds ``pk_calendario`` on ``date = data``; null when the day is missing."""
    dim = calendar.select(
        F.col("data").cast("date").alias("_dim_day"),
        F.col("pk_calendario").cast("long").alias("pk_calendario"),
    )
    return _left_lookup(silver, dim, silver["date"], "_dim_day")


def lookup_stock(fact: DataFrame, stocks: DataFrame, columns=()) -> DataFrame:
    """Left join to the stock list on ``Papel = ticker``.

    Only the key and the requested columns that the fact lacks are taken from the
    stock list, so fact values are never replaced; with no columns requested the
    join only changes row multiplicity (one row per matching stock row).
    """
    extra = [c for c in columns if c not in fact.columns]
    dim = stocks.select(F.col("ticker").alias("_dim_ticker"), *extra)
    return _left_lookup(fact, dim, fact["Papel"], "_dim_ticker")
