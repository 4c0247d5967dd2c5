"""Repeatable stratified splits by key.

Keys are ordered within each class by a seeded 64-bit hash of the key
(ties broken by the key), and each part takes the next ``round(share x
class size)`` keys.  The cut points are found exactly from a bounded
histogram of hash buckets plus a rank inside the few buckets that hold a
cut, and become one (hash, key) threshold pair per class and part.  Every
row is assigned by comparing its own hash with the thresholds of its class,
so rows are never joined back to a key table and copies of a key always
share a split.  The result depends on the seed and the data only, not on
the cluster or the partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
# Bits of the key hash used to locate cut points (a histogram of 2^bits buckets per class).
HASH_BUCKET_BITS = 16


def key_hash(key: str, seed: int = SEED) -> Column:
    """Seeded 64-bit hash of the key."""
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def _hash_bucket(h: Column) -> Column:
    """Top HASH_BUCKET_BITS bits of the hash, ordered like the signed hash: 0 .. 2^bits - 1."""
    return F.shiftright(h, 64 - HASH_BUCKET_BITS) + (1 << (HASH_BUCKET_BITS - 1))


def split_thresholds(df: DataFrame, parts=(("test", 0.2),), key: str = "visit_id",
                     label: str = "conversion", seed: int = SEED) -> dict:
    """Per class, the (hash, key) pair at which each part ends.

    Within a class the distinct keys are ordered by (hash, key); part j ends
    at position round(cumulative share x class keys).  A fixed-size histogram
    of the hash's top bits per class (at most 2 x 65,536 rows) locates the
    bucket that holds each cut, and only the keys of those buckets are
    ranked, so no step sorts or gathers all keys.  Returns
    ``{class value: [(hash, key) or None, ...]}``; None means the part runs
    to the end of the class.  The result is a few pairs per class.
    """
    keys = (df.select(F.col(label).alias("_c"), F.col(key).alias("_k")).distinct()
              .withColumn("_h", key_hash("_k", seed)))
    keys = keys.withColumn("_b", _hash_bucket(F.col("_h"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cuts, acc = [], 0.0
        for _, share in parts:
            acc += float(share)
            cuts.append(acc)
        hist = keys.groupBy("_c", "_b").agg(F.count(F.lit(1)).alias("_cnt"))
        # One window partition per class over at most 2^HASH_BUCKET_BITS buckets.
        w = Window.partitionBy("_c").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
        sizes = keys.groupBy("_c").agg(F.count(F.lit(1)).alias("_n"))
        targets = sizes.select("_c", F.explode(F.array(*[
            F.struct(F.lit(j).alias("_j"), F.round(F.col("_n") * F.lit(c)).cast("long").alias("_pos"))
            for j, c in enumerate(cuts)])).alias("t")).select("_c", "t._j", "t._pos")
        # `targets` has (classes x parts) rows.
        located = hist.join(F.broadcast(targets), "_c").where(
            (F.col("_pos") >= F.col("_before")) & (F.col("_pos") < F.col("_before") + F.col("_cnt"))) \
            .select("_c", "_b", "_j", (F.col("_pos") - F.col("_before")).alias("_off"))
        # `located` has at most (classes x parts) rows; the keys of those buckets are few.
        cand = keys.join(F.broadcast(located), ["_c", "_b"])
        r = F.row_number().over(Window.partitionBy("_c", "_j").orderBy("_h", "_k")) - 1
        picked = cand.withColumn("_r", r).where(F.col("_r") == F.col("_off")).select("_c", "_j", "_h", "_k")
        found: dict = {}
        for row in picked.collect():
            found.setdefault(row["_c"], {})[row["_j"]] = (row["_h"], row["_k"])
        classes = [row["_c"] for row in sizes.select("_c").collect()]
    finally:
        keys.unpersist()
    return {c: [found.get(c, {}).get(j) for j in range(len(cuts))] for c in classes}


def assign_split(df: DataFrame, parts=(("test", 0.2),), rest: str = "train",
                 key: str = "visit_id", label: str = "conversion", seed: int = SEED,
                 name: str = "split") -> DataFrame:
    """Add ``split``: the listed parts take their share of each class's keys in
    turn; the remaining keys go to ``rest``.  Rows need a non-null label.

    The cut points are computed once (see :func:`split_thresholds`) and each
    row compares its own key hash with them, so rows are never joined back
    to a key table.
    """
    thresholds = split_thresholds(df, parts, key, label, seed)
    h, k = key_hash(key, seed), F.col(key)
    expr = None
    for j, (part, _) in enumerate(parts):
        conds = []
        for c, pairs in thresholds.items():
            t = pairs[j]
            in_class = F.col(label) == F.lit(c)
            conds.append(in_class if t is None else
                         in_class & ((h < F.lit(t[0])) | ((h == F.lit(t[0])) & (k < F.lit(t[1])))))
        cond = conds[0] if conds else F.lit(False)
        for extra in conds[1:]:
            cond = cond | extra
        expr = F.when(cond, F.lit(part)) if expr is None else expr.when(cond, F.lit(part))
    expr = expr.otherwise(F.lit(rest)) if expr is not None else F.lit(rest)
    return df.withColumn(name, expr)


def class_weights(df: DataFrame, label: str = "conversion") -> DataFrame:
    """Balancing weight per class: n / (classes x class rows)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n = counts.agg(F.sum("rows")).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(label, "rows", (n / (k * F.col("rows"))).cast("double").alias("weight"))


def with_class_weight(df: DataFrame, label: str = "conversion", name: str = "weight") -> DataFrame:
    """Add the balancing weight of each row's class (rows need a label)."""
    w = class_weights(df, label).select(label, F.col("weight").alias(name))
    # One row per class.
    return df.join(F.broadcast(w), label)
