"""Slices of the visit table and the lists that drive them.

Every slice is a lazy ``where`` so that Catalyst merges it with later
filters and pushes what it can into the scan.  Period slices compare the
parsed visit day with a half-open date range rather than a formatted
string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_name, month_number, quarter_label, quarter_range, year_range
from ..functions.nulls import all_present
from ..schema import LABEL, LEAD_INPUTS, require_columns
from .base import with_visit_day

GRAINS = ("monthly", "quarterly", "yearly")


def _day_in(day: Column, start, end) -> Column:
    return (day >= F.lit(start)) & (day < F.lit(end))


def period_condition(grain: str, value, day: Column | None = None) -> Column:
    """Row condition of a period: a month name in any year, a ``yyyyQn`` quarter, or a year."""
    day = F.col("visit_day") if day is None else day
    if grain == "monthly":
        return F.month(day) == F.lit(month_number(str(value)))
    if grain == "quarterly":
        return _day_in(day, *quarter_range(str(value)))
    if grain == "yearly":
        return _day_in(day, *year_range(value))
    raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def filter_segment(df: DataFrame, countries=None, customer_types=None,
                   quarter: str | None = None) -> DataFrame:
    """Visits in the listed countries and customer types and one quarter.

    Matching is exact text.  An empty or absent list means no restriction and
    keeps nulls; a null value fails a non-empty list; a null day fails the
    quarter.  Output keeps the input columns.
    """
    cols = df.columns
    out = with_visit_day(df)
    if countries:
        out = out.where(F.col("country").isin(list(countries)))
    if customer_types:
        out = out.where(F.col("customer_type").isin(list(customer_types)))
    if quarter:
        out = out.where(period_condition("quarterly", quarter))
    return out.select(*cols)


def filter_period(df: DataFrame, grain: str, value) -> DataFrame:
    """Visits in a period: ``monthly`` month name across all years, ``quarterly``
    label such as 2023Q4, or ``yearly`` year.  Null days never match."""
    cols = df.columns
    return with_visit_day(df).where(period_condition(grain, value)).select(*cols)


def filter_rep(df: DataFrame, rep: str, grain: str, value) -> DataFrame:
    """The sales slice: a period, then one sales rep (exact text)."""
    return filter_period(df, grain, value).where(F.col("sales_rep") == F.lit(rep))


def filter_by_score(df: DataFrame, threshold: float = 0.6,
                    score: str = "conversion_proba") -> DataFrame:
    """Scored rows whose probability reaches ``threshold``; null scores are dropped.

    Raises ``ValueError`` naming the column when the table is not scored.
    """
    require_columns(df, [score], "filter_by_score")
    return df.where(F.col(score) >= F.lit(float(threshold)))


def complete_cases(df: DataFrame, columns=None) -> DataFrame:
    """Rows with no null (or NaN) in the listed columns; by default the label
    and every lead-model input."""
    cols = list(columns) if columns is not None else [LABEL, *LEAD_INPUTS]
    require_columns(df, cols, "complete_cases")
    return df.where(all_present(df, cols))


def restrict_to_scored(df: DataFrame, inputs=None) -> DataFrame:
    """Full-width rows that survive model feature preparation: every model
    input present, whatever the label."""
    return complete_cases(df, list(inputs) if inputs is not None else LEAD_INPUTS)


def dimension_values(df: DataFrame, text_dims=("sales_rep", "country", "customer_type")) -> DataFrame:
    """Distinct values of each slicing dimension, in picker order.

    Text dimensions are listed in ascending binary order; months in calendar
    order, quarters and years ascending, all from the parsed visit day.
    Nulls are left out.  Output: dimension, value, position (1-based).
    """
    v = with_visit_day(df)
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"),
                      F.lit(0).alias("sort_num")) for d in text_dims]
    day = F.col("visit_day")
    pairs += [
        F.struct(F.lit("month").alias("dimension"), month_name(day).alias("value"),
                 F.month(day).alias("sort_num")),
        F.struct(F.lit("quarter").alias("dimension"), quarter_label(day).alias("value"),
                 F.lit(0).alias("sort_num")),
        F.struct(F.lit("year").alias("dimension"), F.year(day).cast("string").alias("value"),
                 F.lit(0).alias("sort_num")),
    ]
    distinct = (v.select(F.explode(F.array(*pairs)).alias("p"))
                 .select("p.*").where(F.col("value").isNotNull()).distinct())
    # One row per distinct dimension value: bounded by the dimension domains.
    w = Window.partitionBy("dimension").orderBy("sort_num", "value")
    return distinct.select("dimension", "value",
                           F.row_number().over(w).cast("int").alias("position"))
