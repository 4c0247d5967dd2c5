"""Forest probabilities for batches of rows.

Spark ML's forest takes one row at a time through all its trees, and with
hundreds of trees most steps wait for memory.  Here each tree, small enough
for the processor's cache, takes a whole batch of rows down one level at a
time.  Splits, leaves and the order in which trees are added up are those of
the Spark ML model, and so are the probabilities, to the last bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tree:
    """Nodes of one tree by number, the root first.

    A row goes to ``below[2 * node + 1]`` if ``low < row[column] <= high``,
    else to ``below[2 * node]``; a leaf leads to itself.
    """

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    below: np.ndarray
    negative: np.ndarray
    positive: np.ndarray
    depth: int


def read_trees(nodes: DataFrame, numeric: int, indicators: list[int]) -> list[Tree]:
    """The trees of a saved two-class forest, from its table of nodes.

    The forest's features are ``numeric`` numbers, then the indicators of one
    category after another.  The trees ask for one column per number and one
    per category instead, which holds the place of the row's indicator.
    """
    split = F.col("nodeData.split")
    table = nodes.select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"), F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"), split["featureIndex"].alias("feature"),
        F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("value"),
        F.get("nodeData.impurityStats", F.lit(0)).alias("negative"), F.get("nodeData.impurityStats", F.lit(1)).alias("positive"),
    ).toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
    starts = numeric + np.cumsum([0, *indicators])
    trees = np.split(np.arange(len(table)), np.flatnonzero(np.diff(table["tree"].to_numpy())) + 1)
    return [_tree({c: table[c].to_numpy()[rows] for c in table.column_names}, numeric, starts) for rows in trees]


def _tree(node: dict[str, np.ndarray], numeric: int, starts: np.ndarray) -> Tree:
    inner, feature, value = node["left"] >= 0, node["feature"], node["value"]
    flag = inner & (feature >= numeric)
    category = np.searchsorted(starts, feature, "right") - 1
    place = feature - starts[category]
    # An indicator's split names the value, 0 or 1, that goes left.
    swap = flag & (value == 1.0)
    left, right = (np.where(inner, node[side], node["node"]) for side in ("left", "right"))
    below = np.stack([np.where(swap, right, left), np.where(swap, left, right)], axis=1)
    total = node["negative"] + node["positive"]
    depth, level = 0, np.array([0])
    while (level := level[inner[level]]).size:
        depth, level = depth + 1, below[level].ravel()
    return Tree(column=np.where(flag, numeric + category, np.where(inner, feature, 0)),
                low=np.where(flag, place - 0.5, value), high=np.where(flag, place + 0.5, np.inf), below=below.ravel(),
                negative=node["negative"] / total, positive=node["positive"] / total, depth=depth)


def positive_share(rows: np.ndarray, trees: list[Tree]) -> np.ndarray:
    """The trees' mean share of positives for each row of a matrix of numbers and places."""
    values, start = rows.ravel(), np.arange(len(rows)) * rows.shape[1]
    negative, positive = np.zeros(len(rows)), np.zeros(len(rows))
    for tree in trees:
        at = np.zeros(len(rows), dtype=np.int64)
        for _ in range(tree.depth):
            value = values.take(start + tree.column.take(at))
            at = tree.below.take(2 * at + ((value > tree.low.take(at)) & (value <= tree.high.take(at))))
        negative += tree.negative.take(at)
        positive += tree.positive.take(at)
    return positive / (negative + positive)


def probability(trees: list[Tree]):
    """The positive-class probability as a function of the number and place columns.

    It is marked as nondeterministic so that Spark works it out once per row:
    a later filter on the score would otherwise score the rows a second time.
    """

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(positive_share(np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns]), trees))

    return score.asNondeterministic()
