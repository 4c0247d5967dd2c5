"""Connected components of large graphs by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.store import release, stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around each node ``a`` instead of to ``a``.

    ``larger``: move the neighbours above ``a``; otherwise ``a`` and those below it.
    """
    around = (edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger
              else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    # Merge joins keep the links on the workers: a broadcast would pass through the Spark driver.
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).hint("merge")
    if larger:
        moved = around.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = (around.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(smallest.select("a", F.col("m").alias("b"))))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node in ``edges(a, b)``.

    Each round halves the depth of the trees that the edges form, until every
    node hangs on its root.  A round's edges are written to the shared work
    folder, and the driver sees only their number and a checksum.
    """
    edges = stored(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    while True:
        turned = stored(_star(_star(edges, larger=True), larger=False), "links")
        release(edges.sparkSession, edges)
        state = turned.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        edges = turned
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
