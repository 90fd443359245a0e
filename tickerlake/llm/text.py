"""Text expressions and row helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: the characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"\x20\x09-\x0D"


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only; every other character stays as it is.

    ``lower`` is used where it cannot touch anything but A-Z, since it is far
    faster than a character-by-character translation.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, lower))


def split_words(text: Column, separators: str = SPACE_CLASS) -> Column:
    """Words of ``text``: its runs of characters outside the ``separators`` class.

    Null and blank texts give an empty array.
    """
    parts = F.split(F.coalesce(text, F.lit("")), f"[{separators}]+")
    return F.array_remove(parts, "")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    A column named in a later projection may be copied into a lambda of it, and then
    runs again for every element; a lambda's own argument is not.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def row_key(key: str, text: str) -> Column:
    """Tells rows apart by id and text, so null and repeated ids are no trouble."""
    return F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"))


def packed(df: DataFrame, *extra: Column) -> DataFrame:
    """All input columns in one struct ``row`` beside ``extra`` working columns.

    Working columns then never clash with the caller's column names.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *extra)


def unpacked(df: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """The caller's columns again plus ``added``; an added name replaces an input's."""
    taken = {name.lower() for name in added}
    kept = [F.col("row")[c].alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in added.items()])
