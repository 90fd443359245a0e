"""High-water marks, load lists and day filters for incremental loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.schema import FLOOR_MARK


def floor_mark() -> Column:
    return F.lit(FLOOR_MARK).cast("timestamp_ntz")


def high_water_mark(df: DataFrame, column: str = "LOADED_DATE") -> DataFrame:
    """One row, ``mark``: the greatest value of ``column``, or the floor when empty."""
    return df.agg(F.coalesce(F.max(column), floor_mark()).alias("mark"))


def filter_after_high_water(df: DataFrame, target: DataFrame | None,
                            column: str = "LOADED_DATE") -> DataFrame:
    """Rows of ``df`` strictly after the target's greatest ``column``.

    The mark is an uncorrelated scalar subquery over ``target`` (a partial then
    final max), evaluated once and pushed into the filter as a literal; a null
    target or an empty one falls back to 1900-01-01. Null times never pass.
    """
    if target is None:
        return df.where(F.col(column) > floor_mark())
    mark = high_water_mark(target.select(column), column).scalar()
    return df.where(F.col(column) > mark)


def filter_from_day(df: DataFrame, day, column: str = "date") -> DataFrame:
    """Rows whose ``column`` is on or after ``day`` (future dates included)."""
    return df.where(F.col(column) >= F.lit(_as_date(day)))


def _as_date(day):
    if isinstance(day, str):
        return dt.date.fromisoformat(day)
    return day


def distinct_loads(df: DataFrame, column: str = "LOADED_DATE") -> DataFrame:
    """Distinct load times."""
    return df.select(column).distinct()


def load_summary(bronze: DataFrame) -> DataFrame:
    """Per distinct LOADED_DATE (null is one value): rows and distinct non-null tickers."""
    return bronze.groupBy("LOADED_DATE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Papel").alias("tickers"),
    )


def latest_loads(df: DataFrame, column: str = "LOADED_DATE", k: int = 2) -> DataFrame:
    """The ``k`` newest distinct non-null load times (a top-k, not a full sort)."""
    return (
        df.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .orderBy(F.col(column).desc())
        .limit(k)
    )


def previous_load(df: DataFrame, column: str = "LOADED_DATE") -> DataFrame:
    """One row: the second-newest load, the only one, or the floor when none."""
    top = latest_loads(df, column, 2)
    return top.agg(F.coalesce(F.min(column), floor_mark()).alias("previous_load"))
