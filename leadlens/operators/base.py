"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_day

# Money is summed as an exact decimal and turned into a double last, so a
# total does not depend on the order in which partitions are combined.
MONEY_DECIMAL = "decimal(28,6)"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows dealt out over ``partitions``, by default ``spark.sql.shuffle.partitions``.

    A table stored as one large row group is read by one task; an operator
    that expands every row many times deals its input out first.  The number
    does not depend on the cluster's cores, and neither does what is computed.
    """
    return df.repartition(partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_visit_day(df: DataFrame, text: str = "date", name: str = "visit_day") -> DataFrame:
    """Add the parsed visit day unless the table already has it."""
    if name in df.columns:
        return df
    return df.withColumn(name, parse_day(text))


def decimal_to_double(c: Column) -> Column:
    """The double nearest to a decimal (through its exact text, so rounded once)."""
    return c.cast("string").cast("double")


def money_sum(col: str) -> Column:
    """Exact sum of a money column (nulls and NaN skipped), 0 when nothing is summed."""
    return F.coalesce(money_sum_or_null(col), F.lit(0.0))


def money_value(col: str) -> Column:
    """The column as a double, null where it is NaN."""
    value = F.col(col).cast("double")
    return F.when(~F.isnan(value), value)


def money_parts(col: str) -> tuple[Column, Column]:
    """The two sums behind a money total, the exact decimal and what it can't hold.

    Sums of either part can be summed again; :func:`money_total` joins them.
    """
    exact = F.col(col).try_cast(MONEY_DECIMAL)
    return F.sum(exact), F.sum(money_value(col) - F.coalesce(exact.cast("double"), F.lit(0.0)))


def money_total(exact: Column, left_over: Column) -> Column:
    """The double that the two parts of a money total stand for, null when nothing is summed."""
    return F.coalesce(decimal_to_double(exact), F.lit(0.0)) + left_over


def money_sum_or_null(col: str) -> Column:
    """Sum of a money column, null when nothing is summed.

    Exact for whatever fits the decimal; what it can't hold, very large values
    and digits past the sixth decimal, is summed as doubles beside it.
    """
    return money_total(*money_parts(col))


def money_mean(col: str) -> Column:
    """Mean of a money column from its exact sum; null when no value."""
    return F.try_divide(money_sum_or_null(col), F.count(money_value(col)))


def count_true(col: str) -> Column:
    """Rows where the boolean column is true (nulls are not counted)."""
    return F.count_if(F.col(col))


def flag_mean(col: str) -> Column:
    """Mean of a boolean as 1/0 over its non-null values."""
    return F.avg(F.col(col).cast("double"))


def rate_percent(part: Column, whole: Column) -> Column:
    """100 x part / whole, 0 when whole is 0."""
    return F.coalesce(F.try_divide(part * F.lit(100.0), whole.cast("double")), F.lit(0.0))


def over_all(expr: Column) -> Column:
    """``expr`` evaluated over the whole (already aggregated, dimension-sized) table."""
    return expr.over(Window.partitionBy())


def rank_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """1-based position over an aggregated table whose size is bounded by a dimension."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
