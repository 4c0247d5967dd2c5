"""Missing-value rules: NaN in a float column counts as missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (FloatType, DoubleType))


def is_present(df: DataFrame, name: str) -> Column:
    """True where column ``name`` holds a usable value."""
    c = F.col(name)
    return (c.isNotNull() & ~F.isnan(c)) if _is_float(df, name) else c.isNotNull()


def all_present(df: DataFrame, names) -> Column:
    """True where every listed column holds a usable value."""
    return reduce(lambda a, b: a & b, [is_present(df, n) for n in names], F.lit(True))


def nan_to_null(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null (unchanged for non-float columns)."""
    c = F.col(name)
    return F.when(~F.isnan(c), c) if _is_float(df, name) else c


def quote(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def value_sql(df: DataFrame, name: str) -> str:
    """SQL text of the column as a double with NaN turned into null."""
    q = quote(name)
    if _is_float(df, name):
        return f"CAST(CASE WHEN isnan({q}) THEN NULL ELSE {q} END AS DOUBLE)"
    return f"CAST({q} AS DOUBLE)"


def missing_sql(df: DataFrame, name: str) -> str:
    """SQL text that is true where the column is null, or NaN in a float column."""
    q = quote(name)
    return f"({q} IS NULL OR isnan({q}))" if _is_float(df, name) else f"({q} IS NULL)"
