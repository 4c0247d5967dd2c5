"""How far a new batch of rows differs from the rows a model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import value_sql
from .ranking import running_totals


def _value_counts(df: DataFrame, numbers: list[str], flags: list[str], texts: list[str]) -> DataFrame:
    """Rows per input and value, in ``number`` or ``text``; both are null for missing values."""
    item = "named_struct('input', '{0}', 'number', {1}, 'text', {2})"
    items = [item.format(c, f"CAST({value_sql(df, c)} AS DOUBLE)", "CAST(NULL AS STRING)") for c in numbers]
    items += [item.format(c, "CAST(NULL AS DOUBLE)", f"CAST(`{c}` AS STRING)") for c in flags + texts]
    return df.selectExpr(f"inline(array({', '.join(items)}))").groupBy("input", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def input_drift(known: DataFrame, batch: DataFrame, numbers: list[str], flags: list[str], texts: list[str]) -> DataFrame:
    """input, visits_missing, batch_missing, drift and unseen_rows per model input.

    ``drift`` lies between 0 and 1: for numbers the largest gap between the
    two cumulative distributions, for flags and texts half the summed gaps
    between the shares of each value.  ``unseen_rows`` counts batch rows whose
    text is new.  An empty table gives null shares and null drift.
    """
    inputs = [*numbers, *flags, *texts]
    none = F.lit(0).cast("long")
    counts = (_value_counts(known, numbers, flags, texts).select("input", "number", "text", F.col("n").alias("old"), none.alias("new"))
              .unionByName(_value_counts(batch, numbers, flags, texts)
                           .select("input", "number", "text", none.alias("old"), F.col("n").alias("new")))
              .groupBy("input", "number", "text").agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    held = lambda c: F.coalesce(F.sum(F.when(present, F.col(c))), F.lit(0))
    # One row per model input.
    totals = counts.groupBy("input").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"), held("old").alias("old_held"), held("new").alias("new_held"),
        F.coalesce(F.sum(F.when(present & (F.col("old") == 0), F.col("new"))), F.lit(0)).alias("unseen"))
    gap = F.abs(F.try_divide("old", "old_held") - F.try_divide("new", "new_held"))
    below = running_totals(counts.where("number IS NOT NULL"), [F.col("input"), F.col("number")],
                           {"old_below": F.col("old"), "new_below": F.col("new")}, groups=["input"])
    up_to = below.select("input", (F.col("old") + F.col("old_below")).alias("old"), (F.col("new") + F.col("new_below")).alias("new"))
    drifts = (up_to.join(F.broadcast(totals), "input").groupBy("input").agg(F.max(gap).alias("drift"))
              .unionByName(counts.where("text IS NOT NULL").join(F.broadcast(totals), "input")
                           .groupBy("input").agg((F.sum(gap) / 2).alias("drift"))))
    listed = known.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, inputs))).alias("input"))
    return listed.join(totals, "input", "left").join(drifts, "input", "left").select(
        "input", F.try_divide(F.col("old_rows") - F.col("old_held"), "old_rows").alias("visits_missing"),
        F.try_divide(F.col("new_rows") - F.col("new_held"), "new_rows").alias("batch_missing"), "drift",
        F.when(F.col("input").isin(texts), F.coalesce("unseen", F.lit(0))).cast("long").alias("unseen_rows"))
