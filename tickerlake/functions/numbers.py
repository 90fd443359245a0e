"""Brazilian-format (pt-BR) number and percent parsing as Spark column expressions.

A cell is one of three things:

* missing: null, empty, ``-`` or ``nan`` (any case) once spaces are trimmed;
* parsed: an optional ``-``, a digit, then digits and dots, optionally ``,`` and
  digits; percent columns may end in one ``%``;
* malformed: anything else (``1,2,3``, ``1d``, ``#N/D``, ``12,34%`` in a number
  column).

Every dot is a thousands separator and is dropped; the comma is the decimal
point. Percent cells are divided by 100 whether or not the ``%`` is present.
Everything here is a native expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^-?[0-9][0-9.]*(,[0-9]+)?\z"
PERCENT_PATTERN = r"^-?[0-9][0-9.]*(,[0-9]+)?%?\z"

MISSING = "missing"
MALFORMED = "malformed"
PARSED = "parsed"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Cell text with surrounding spaces removed."""
    return F.trim(_col(c))


def is_missing(c) -> Column:
    """True for null, empty, ``-`` and ``nan`` cells."""
    t = trimmed(c)
    return t.isNull() | F.lower(t).isin("", "-", "nan")


def is_well_formed(c, percent: bool = False) -> Column:
    """True when the trimmed text is a pt-BR number (or percent)."""
    return trimmed(c).rlike(PERCENT_PATTERN if percent else NUMBER_PATTERN)


def cell_state(c, percent: bool = False) -> Column:
    """``missing``, ``malformed`` or ``parsed`` for one metric cell."""
    return (
        F.when(is_missing(c), F.lit(MISSING))
        .when(is_well_formed(c, percent), F.lit(PARSED))
        .otherwise(F.lit(MALFORMED))
    )


def is_malformed(c, percent: bool = False) -> Column:
    return ~is_missing(c) & ~is_well_formed(c, percent)


def parse_number(c, percent: bool = False) -> Column:
    """pt-BR text to double; null for missing and malformed cells.

    ``1.234,56`` -> 1234.56, ``1.5`` -> 15.0, ``12,50%`` -> 0.125 (percent).
    """
    t = trimmed(c)
    plain = F.translate(t, ",.%", ".")
    value = plain.try_cast("double")
    if percent:
        value = value / F.lit(100.0)
    return F.when(is_well_formed(c, percent), value)


def parse_number_strict(c, percent: bool = False, name: str = "cell") -> Column:
    """Like :func:`parse_number`, but a malformed cell fails the query."""
    return F.when(
        is_malformed(c, percent),
        F.raise_error(F.concat(F.lit(f"malformed {name}: "), _col(c))),
    ).otherwise(parse_number(c, percent))


def parse_locale_numbers(df, columns, strict: bool = False):
    """Parse the given columns of ``df`` in place as pt-BR numbers."""
    return df.withColumns(
        {c: (parse_number_strict(c, False, c) if strict else parse_number(c, False)) for c in columns}
    )


def parse_locale_percents(df, columns, strict: bool = False):
    """Parse the given columns of ``df`` in place as pt-BR percents (fractions)."""
    return df.withColumns(
        {c: (parse_number_strict(c, True, c) if strict else parse_number(c, True)) for c in columns}
    )
