"""Data quality: value rules per row and removal of re-delivered copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_day


def visit_rules(df: DataFrame) -> list[tuple[str, Column]]:
    """(rule name, broken condition) pairs of the visit table, in report order.

    rating: feedback_rating, when present, is 1 to 5.
    duration: session_duration, when present, is at least 0.
    pages: pages_per_visit, when present, is at least 1.
    success: ai_success_rate, when present and not NaN, is from 0 to 1.
    date: the date text, when present, parses as a visit day.
    """
    rate = F.col("ai_success_rate")
    return [
        ("rating", F.col("feedback_rating").isNotNull() & ~F.col("feedback_rating").between(1, 5)),
        ("duration", F.col("session_duration").isNotNull() & (F.col("session_duration") < 0)),
        ("pages", F.col("pages_per_visit").isNotNull() & (F.col("pages_per_visit") < 1)),
        ("success", rate.isNotNull() & ~F.isnan(rate) & ~rate.between(0, 1)),
        ("date", F.col("date").isNotNull() & parse_day("date").isNull()),
    ]


def with_broken_rules(df: DataFrame, rules=None, name: str = "broken") -> DataFrame:
    """Add an array of the names of the rules each row breaks (empty when none)."""
    rs = rules if rules is not None else visit_rules(df)
    return df.withColumn(name, F.array_compact(F.array(*[F.when(cond, F.lit(r)) for r, cond in rs])))


def validate_visits(df: DataFrame, key: str = "visit_id") -> DataFrame:
    """One row per row breaking at least one rule: key and the broken rule names."""
    return split_by_rules(df)[1].select(key, "broken")


def split_by_rules(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their broken rule names)."""
    checked = with_broken_rules(df)
    clean = checked.where(F.size("broken") == 0).drop("broken")
    return clean, checked.where(F.size("broken") > 0)


def dedupe_visits(df: DataFrame, key: str = "visit_id") -> DataFrame:
    """One row per key, for tables whose rows sharing a key are whole copies.

    Rows are dealt out by key first, so whole rows are exchanged and sorted
    once; a key has a handful of copies, so no task sees a hot group.
    """
    return df.repartition(key).dropDuplicates([key])


def add_new_visits(visits: DataFrame, delivery: DataFrame, key: str = "visit_id") -> DataFrame:
    """``visits`` and the delivered rows with a key that it lacks, one row per key.

    The result has the columns of ``visits``; one that the delivery lacks is
    null in its rows.  Delivered rows without a key are left out.
    """
    new = delivery.where(F.col(key).isNotNull())
    new = new.select(*(F.col(f.name).cast(f.dataType) if f.name in new.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in visits.schema.fields))
    new = dedupe_visits(new, key).join(visits.select(key), key, "left_anti")
    return dedupe_visits(visits, key).unionByName(new)
