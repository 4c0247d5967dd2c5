"""Display label columns on result tables.

Labels are text columns added next to the numbers they describe, so a
result table can be shown as it is without losing the numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import compact_number, fixed, percent_label


def with_compact_labels(df: DataFrame, columns, prefix: str = "", suffix: str = "_label") -> DataFrame:
    """Add ``<col>_label`` = prefix + compact form (``2 M``, ``3.4 K``, ``999``) per column."""
    out = df
    for c in columns:
        out = out.withColumn(f"{c}{suffix}", F.concat(F.lit(prefix), compact_number(F.col(c))))
    return out


def with_display_labels(df: DataFrame, formats: dict[str, tuple[int, bool]], suffix: str = "_label") -> DataFrame:
    """Add fixed-decimal labels: ``formats`` maps a column to (decimals, as percent).

    Rounding is to nearest on the exact binary value, ties to even.
    """
    out = df
    for c, (decimals, percent) in formats.items():
        label = percent_label(F.col(c), decimals) if percent else fixed(F.col(c), decimals)
        out = out.withColumn(f"{c}{suffix}", label)
    return out
