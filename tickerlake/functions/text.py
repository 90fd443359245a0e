"""Small text helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around tickers and header names.
WHITESPACE = " \t\r\n\f\u000b"


def strip_whitespace(c, chars: str = WHITESPACE) -> Column:
    """``c`` with the given characters removed from both ends."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(chars))


def bind_once(value: Column, build) -> Column:
    """Generator column that evaluates ``value`` once per row and emits ``build(value)``.

    ``build`` returns a struct; its fields become columns (use it alone as the
    generator of a ``select``). Binding through a lambda variable and ``inline``
    keeps Spark from copying an expensive expression into every later use, such as
    a filter pushed below the projection.
    """
    return F.inline(F.transform(F.array(value), lambda v: build(v)))
