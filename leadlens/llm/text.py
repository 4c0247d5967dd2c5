"""Column expressions and byte helpers for splitting text into words and lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    Inside a lambda an ordinary column expression is computed again for every
    array element; a lambda variable is not.
    """
    return F.transform(F.array(value), use)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACE))


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(strip(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def text_key(text: Column) -> Column:
    """A 64-bit key that tells apart the texts of rows with the same identifier."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
