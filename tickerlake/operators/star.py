"""A complete star schema: every fact finds its company and its calendar day.

Dimension rows that are missing are added. New companies get dense keys above all that are in use; workers
number their own rows and only the counts of partitions are put in order, so no task numbers them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.snapshots import normalized_ticker
from tickerlake.schema import STAR_FACT_COLUMNS, UNKNOWN_COMPANY_KEY

_PARTITION_BIT = 33


def with_row_numbers(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with gapless numbers from 0, in no particular order. Checkpoints ``rows``, so numbers stay the same."""
    placed = rows.withColumn("_line", F.monotonically_increasing_id()).checkpoint().withColumn(
        "_part", F.shiftright("_line", _PARTITION_BIT))
    counts = placed.groupBy("_part").agg(F.min("_line").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(starts, "_part").withColumn(name, F.col("_line") + F.col("_shift")).drop("_part", "_line", "_shift")


def complete_calendar(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """The calendar and the facts' days that it lacks, each under its ``yyyymmdd`` key."""
    missing = facts.select(F.col("date").alias("data")).where("data IS NOT NULL").distinct().join(calendar, "data", "left_anti")
    return calendar.select("pk_calendario", "data").unionByName(
        missing.select(F.date_format("data", "yyyyMMdd").cast("long").alias("pk_calendario"), "data"))


def _of_unknown_company(facts: DataFrame):
    ticker = normalized_ticker("Papel")
    return (F.col("fk_empresas") == UNKNOWN_COMPANY_KEY) & F.coalesce(ticker != "", F.lit(False))


def complete_companies(facts: DataFrame, companies: DataFrame, stocks: DataFrame) -> DataFrame:
    """The companies and one new row for each ticker of the facts that has none.

    A new company takes the listing segment of its ticker's newest row in the stock list.
    """
    known = companies.select("pk_empresas", "cod_listagem", "ticker")
    wanted = facts.where(_of_unknown_company(facts)).select(normalized_ticker("Papel").alias("ticker")).distinct()
    missing = wanted.join(known.select(normalized_ticker("ticker").alias("ticker")), "ticker", "left_anti")
    newest = stocks.groupBy(normalized_ticker("ticker").alias("ticker")).agg(
        F.max(F.struct("LOADED_DATE", "cod_listagem"))["cod_listagem"].alias("cod_listagem"))
    used = known.agg(F.max("pk_empresas")).first()[0] or 0
    used = max(used, facts.where(F.col("fk_empresas") != UNKNOWN_COMPANY_KEY).agg(F.max("fk_empresas")).first()[0] or 0)
    key = F.col("number") + used + 1
    key = key + F.when((F.lit(used) < UNKNOWN_COMPANY_KEY) & (key >= UNKNOWN_COMPANY_KEY), 1).otherwise(0)
    added = with_row_numbers(missing.join(newest, "ticker", "left"), "number")
    return known.unionByName(added.select(key.alias("pk_empresas"), "cod_listagem", "ticker"))


def star_facts(facts: DataFrame, companies: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per fact with the keys of its company and day, given complete dimensions.

    Of repeated dimension rows the one with the least key counts. Only facts with a null or blank ticker
    keep the unknown-company key.
    """
    days = calendar.groupBy(F.col("data").alias("date")).agg(F.min("pk_calendario").alias("pk_calendario"))
    best = companies.groupBy(normalized_ticker("ticker").alias("_ticker")).agg(F.min(F.struct("pk_empresas", "cod_listagem")).alias("_company"))
    unknown = F.coalesce(_of_unknown_company(facts), F.lit(False))
    found = facts.where(unknown).withColumn("_ticker", normalized_ticker("Papel")).join(best, "_ticker").withColumns(
        {"fk_empresas": F.col("_company.pk_empresas"), "cod_listagem": F.col("_company.cod_listagem")})
    keyed = facts.where(~unknown).unionByName(found.select(facts.columns))
    return keyed.join(days, "date", "left").select(*STAR_FACT_COLUMNS)
