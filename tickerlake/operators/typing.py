"""Typing bronze text: metric parsing and the list of malformed cells per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.numbers import is_malformed, parse_number
from tickerlake.functions.text import strip_whitespace
from tickerlake.operators.partitioning import spread_over_slots
from tickerlake.schema import METRICS, PERCENT_METRICS


def typed_metrics() -> dict[str, Column]:
    """Each metric parsed from its own text: numbers, or fractions for percents."""
    return {m: parse_number(m, m in PERCENT_METRICS) for m in METRICS}


def malformed_cells() -> Column:
    """Array of ``struct(column_name, cell)`` for the row's malformed metric cells."""
    tagged = [
        F.when(
            is_malformed(m, m in PERCENT_METRICS),
            F.struct(F.lit(m).alias("column_name"), F.col(m).alias("cell")),
        )
        for m in METRICS
    ]
    return F.filter(F.array(*tagged), lambda x: x.isNotNull())


def type_metrics(df: DataFrame) -> DataFrame:
    """Replace the 20 metric text columns with doubles (malformed and missing -> null)."""
    return df.withColumns(typed_metrics())


def quarantine_bad_rows(bronze: DataFrame) -> DataFrame:
    """One row per problem that keeps a bronze row from being typed cleanly.

    Problems are ``missing_ticker`` (null or blank Papel), ``missing_load_time``
    (null LOADED_DATE) and ``malformed_metric`` once per malformed cell, naming the
    column and keeping the original text. Repeated bronze rows repeat their problems.
    """
    row_problem = F.struct(
        F.lit(None).cast("string").alias("problem"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("cell"),
    )
    missing_ticker = F.when(
        F.col("Papel").isNull() | (strip_whitespace("Papel") == ""),
        row_problem.withField("problem", F.lit("missing_ticker")),
    )
    missing_load = F.when(
        F.col("LOADED_DATE").isNull(),
        row_problem.withField("problem", F.lit("missing_load_time")),
    )
    metric_problems = F.transform(
        malformed_cells(),
        lambda x: F.struct(
            F.lit("malformed_metric").alias("problem"),
            x["column_name"].alias("column_name"),
            x["cell"].alias("cell"),
        ),
    )
    problems = F.concat(
        F.filter(F.array(missing_ticker, missing_load), lambda x: x.isNotNull()),
        metric_problems,
    )
    return (
        spread_over_slots(bronze).select("Papel", "LOADED_DATE", F.explode(problems).alias("p"))
        .select("Papel", "LOADED_DATE", "p.problem", "p.column_name", "p.cell")
    )


def malformed_metric_rows(bronze: DataFrame) -> DataFrame:
    """Quarantine of bronze rows with malformed metric text, one row per bad cell."""
    return bronze.select(
        "Papel", "LOADED_DATE", F.explode(malformed_cells()).alias("bad")
    ).select("Papel", "LOADED_DATE", "bad.column_name", "bad.cell")
