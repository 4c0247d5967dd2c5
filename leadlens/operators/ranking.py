"""Global positions and running totals without funnelling rows into one task.

A window with no partition key sorts every row in a single task.  Here the
rows are range-partitioned on the order key instead: each partition holds a
contiguous slice of the order, so a window inside each partition plus a tiny
table of per-partition offsets gives exact global results.  A hot order key
is split across partitions by the trailing order columns, so one value
holding a third of the rows does not land in one task.

The partitioned rows are checkpointed once (see :func:`_fixed`), so
these helpers need ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rank error of the quantile sketches: at most this part of the rows.
SKETCH_ACCURACY = 10_000


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fixed(ranged: DataFrame) -> DataFrame:
    """The range-partitioned rows with one cut for every later use.

    The range bounds are sampled from the input, whose order after a shuffle
    is not fixed: a re-evaluation could cut the ranges elsewhere.  A reliable
    checkpoint (in spark.checkpoint.dir) prevents that and survives the loss of
    an executor.
    """
    kept = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = kept.checkpoint(eager=True)
    kept.unpersist()
    return fixed


def _sums_before(ranged: DataFrame, names: list[str]) -> DataFrame:
    """Add to each row the sums of the columns ``_v_<name>`` over the earlier rows of its partition, as ``_l_<name>``.

    Rows keep their partition and order, so nothing is exchanged.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                value = batch.column(f"_v_{name}").fill_null(0).to_numpy()
                upto = held[name] + np.cumsum(value)
                batch = batch.append_column(f"_l_{name}", pa.array(upto - value))
                held[name] = upto[-1] if len(upto) else held[name]
            yield batch

    return ranged.mapInArrow(add, T.StructType([*ranged.schema, *(T.StructField(f"_l_{n}", T.LongType()) for n in names)]))


def running_totals(df: DataFrame, order: list[Column], values: dict[str, Column],
                   partitions: int | None = None, groups: list[str] | None = None) -> DataFrame:
    """Add, per row, the sum of each value over all rows before it in ``order``.

    ``values`` maps output column names to whole-number expressions.  The sums
    are exclusive (the row itself is not included).  ``order`` should be a total
    order; rows that tie on every order column get distinct but arbitrary
    places among themselves.  With ``groups`` (leading columns of ``order``,
    few distinct values such as a handful of column names or splits) the
    sums restart in each group.  Rows are exchanged once.
    """
    n = _partitions(df, partitions)
    names = list(values)
    staged = df.select("*", *[v.cast("long").alias(f"_v_{k}") for k, v in values.items()])
    ranged = staged.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = _fixed(_sums_before(ranged, names).withColumn("_part", F.spark_partition_id()))
    # One row per range partition: a table of at most `n` rows.
    totals = local.groupBy("_part").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in names])
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_t_{k}").over(prior), F.lit(0)).alias(f"_o_{k}") for k in names])
    joined = local.join(F.broadcast(offsets), "_part")
    keep = [c for c in df.columns]
    out = joined.select(*keep, *[(F.col(f"_l_{k}") + F.col(f"_o_{k}")).alias(k) for k in names])
    if not groups:
        return out
    # The running total at each group's first row is what earlier groups hold.
    firsts = out.groupBy(*groups).agg(*[
        F.min_by(F.col(k), F.struct(*order)).alias(f"_b_{k}") for k in names])
    return out.join(F.broadcast(firsts), groups).select(
        *keep, *[(F.col(k) - F.col(f"_b_{k}")).alias(k) for k in names])


def positions(df: DataFrame, order: list[Column], name: str = "position",
              partitions: int | None = None) -> DataFrame:
    """0-based global position of each row in ``order``.

    Rows are exchanged once: their place inside a sorted range is a row number
    that Spark counts per partition.
    """
    ranged = df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    # The upper bits of this id are the partition, the lower 33 count its rows.
    placed = _fixed(ranged.withColumn("_id", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_id", 33))
    # One row per range partition.
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_before"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before")
    return placed.join(F.broadcast(offsets), "_part").select(*df.columns, place.alias(name))


def _only_near_ranks(values: DataFrame, probs: list[float]) -> DataFrame:
    """``column`` and ``value`` rows with all values far from the wanted ranks merged.

    A quantile sketch gives, per column and wanted rank, a stretch of values
    that is sure to hold it.  Values between two stretches become the end of
    the lower one and values before the first become minus infinity: neither
    changes which value stands at a wanted rank.  A column of few values,
    where the sketch's error is below one rank or so, is kept as it is.
    """
    margin, probs = 2 / SKETCH_ACCURACY, sorted(probs)
    ends = [max(p - margin, 0.0) for p in probs] + [min(p + margin, 1.0) for p in probs]
    # One row per column.
    sketch = values.groupBy("column").agg(F.count(F.lit(1)).alias("n"),
                                          F.percentile_approx("value", ends, SKETCH_ACCURACY).alias("ends"))
    value, low, high = F.col("value"), lambda i: F.col("ends")[i], lambda i: F.col("ends")[i + len(probs)]
    merged = F.when(F.col("n") <= 4 * SKETCH_ACCURACY, value)
    for i in reversed(range(len(probs))):
        merged = merged.when(value > high(i), high(i)).when(value >= low(i), value)
    return values.join(F.broadcast(sketch), "column").select(
        "column", merged.otherwise(F.lit(float("-inf"))).alias("value"))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    partitions: int | None = None) -> DataFrame:
    """Exact interpolated quantiles of several columns in one distributed pass.

    Returns one row per (column, prob) with ``value``: the quantile of the
    column's non-null, non-NaN values with linear interpolation between order
    statistics (1, 2, 3, 10 give 1.75, 2.5, 4.75 at 0.25, 0.5, 0.75).

    Values far from the wanted ranks are merged first, so what is counted per
    distinct (column, value) and exchanged is a small part of a long column;
    running counts over the sorted distinct values then locate the two order
    statistics around each wanted rank.  No task ever holds a whole column.
    """
    stacked = df.selectExpr("inline(array(" + ", ".join(
        f"named_struct('column', '{c}', 'value', CAST(`{c}` AS DOUBLE))" for c in columns) + "))")
    stacked = stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = _only_near_ranks(stacked, probs).groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    cum = running_totals(counts, [F.col("column"), F.col("value")], {"before": F.col("cnt")},
                         partitions, groups=["column"])
    # Column sizes, then the 0-based ranks each quantile needs.
    sizes = counts.groupBy("column").agg(F.sum("cnt").alias("n"))
    wanted = sizes.select(
        "column", "n",
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob"))
    wanted = wanted.select(
        "column", "prob",
        ((F.col("n") - 1) * F.col("prob")).alias("h"))
    wanted = wanted.select(
        "column", "prob", "h",
        F.floor("h").cast("long").alias("k_lo"),
        F.least(F.ceil("h").cast("long"), F.floor("h").cast("long") + 1).alias("k_hi"))
    # Each needed rank falls in exactly one distinct value's range [before, before + cnt).
    ranks = wanted.select("column", "prob", "h", F.col("k_lo").alias("k"), F.lit("lo").alias("side")) \
        .unionByName(wanted.select("column", "prob", "h", F.col("k_hi").alias("k"), F.lit("hi").alias("side")))
    # `ranks` has (columns x probs x 2) rows: small and bounded by the request.
    hit = cum.join(F.broadcast(ranks), "column").where(
        (F.col("k") >= F.col("before")) & (F.col("k") < F.col("before") + F.col("cnt")))
    both = hit.groupBy("column", "prob", "h").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("lo"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("hi"))
    frac = F.col("h") - F.floor("h")
    # Equal neighbours need no interpolation, and infinite ones allow none.
    value = F.when(F.col("hi").isNull() | (F.col("hi") == F.col("lo")), F.col("lo")).otherwise(
        F.col("lo") + (F.col("hi") - F.col("lo")) * frac)
    return both.select("column", "prob", value.alias("value"))
