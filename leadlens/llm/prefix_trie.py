"""A trie of conversations that shows which openings they share.

A conversation is a string of turns.  Chained digests stand for its prefixes,
so two conversations share their first d turns exactly if their d-th digests
are equal, and strings sorted by these digests keep every subtree together.
Sorted conversations are dealt out in ranges; each range becomes a z-fast trie
of its own, and the few nodes on the edges between ranges are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from leadlens.llm.sorted_rows import JoinedDigest, record_batches, rows
from leadlens.llm.store import stored

DIGEST = 16
NO_IDS = hashlib.sha256().hexdigest()


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & (-1 << (low ^ high).bit_length() - 1)


def prefix(path: bytes, depth: int) -> bytes:
    """The digest that stands for the first ``depth`` turns; empty if there are fewer."""
    return path[DIGEST * (depth - 1):DIGEST * depth]


def common_depth(a: bytes, b: bytes, known: int = 0) -> int:
    """How many turns two strings share at the start; at least ``known``."""
    low, high = known, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if prefix(a, middle) == prefix(b, middle):
            low = middle
        else:
            high = middle - 1
    return low


@dataclass(slots=True, eq=False)
class Node:
    """A compacted node: its edge covers the depths ``above + 1`` to ``depth`` of ``path``."""

    path: bytes
    chars: np.ndarray
    above: int
    depth: int
    children: list[Node] = field(default_factory=list)
    n: int = 0
    first: object = None
    ends: str | None = None
    # Set when the trie is expanded.
    known: int = 0
    leaves: int = 0
    saved: np.ndarray | None = None


class ZFastTrie:
    """Compacted nodes, found through a table of handles.

    A node's handle is the prefix at the two-fattest depth of its edge.  Fat
    binary search over such depths finds where a string leaves the trie; the
    number of look-ups grows with the logarithm of the string's length.
    """

    def __init__(self) -> None:
        self.root = Node(b"", np.empty(0, np.int64), 0, 0)
        self._handles: dict[bytes, Node] = {}
        self._edges: dict[bytes, Node] = {}

    def exit_node(self, path: bytes) -> Node:
        """The node on whose edge, or at whose end, ``path`` leaves the trie."""
        node, low, high = self.root, 0, len(path) // DIGEST
        while low < high:
            middle = two_fattest(low, high)
            found = self._handles.get(prefix(path, middle))
            if found is None:
                high = middle - 1
            elif prefix(path, found.depth) == prefix(found.path, found.depth):
                node, low = found, found.depth
            else:
                return found
        return self._edges.get(prefix(path, node.depth + 1), node)

    def insert(self, path: bytes, chars: np.ndarray, n: int, first: object, ends: str | None) -> None:
        """Add a string of turns that ``n`` conversations consist of, the smallest of them ``first``."""
        node, length = self.exit_node(path), len(path) // DIGEST
        depth = min(common_depth(path, node.path, node.above), node.depth)
        if depth < node.depth:
            self._split(node, depth)
        if depth < length:
            leaf = Node(path, chars, depth, length)
            node.children.append(leaf)
            self._enter(leaf)
            node = leaf
        node.n, node.first, node.ends = n, first, ends

    def _enter(self, node: Node) -> None:
        self._handles[prefix(node.path, two_fattest(node.above, node.depth))] = node
        self._edges[prefix(node.path, node.above + 1)] = node

    def _split(self, node: Node, depth: int) -> None:
        """Cut the edge of ``node`` at ``depth``; a new node below takes over what it held."""
        del self._handles[prefix(node.path, two_fattest(node.above, node.depth))]
        lower = Node(node.path, node.chars, depth, node.depth, node.children, node.n, node.first, node.ends)
        node.depth, node.children, node.n, node.first, node.ends = depth, [lower], 0, None, None
        self._enter(node)
        self._enter(lower)

    def expand(self, before: bytes, after: bytes) -> Iterator[tuple]:
        """Every node with members: one row for each depth of each edge.

        ``before`` and ``after`` are the nearest strings of the neighbouring
        ranges.  Nodes on their paths are shared with those ranges: a row has
        this range's part of the numbers, and what must count once, a node's
        text and its place among the children, counts where the node comes first.
        """
        order = [(self.root, self.root)]
        for node, _ in order:
            order.extend((child, node) for child in node.children)
        for node, _ in reversed(order):
            node.n += sum(child.n for child in node.children)
            node.first = min((f for f in (node.first, *(c.first for c in node.children)) if f is not None), default=None)
            node.known = min(common_depth(node.path, before), node.depth)
            node.leaves = sum(child.leaves for child in node.children) if node.children else min(node.n, 1)
            depths = np.arange(node.above + 1, node.depth + 1)
            spared = node.chars[node.above:node.depth] * (node.n - (depths > node.known) if node.n else 0)
            below = sum(int(child.saved[0]) for child in node.children)
            node.saved = np.append(np.cumsum(spared[::-1])[::-1], 0) + below
        yield (b"", 0, None, None, True, self.root.n, self.root.first, self._new_children(self.root), self.root.leaves,
               int(self.root.saved[0]), self.root.ends)
        for node, parent in order[1:]:
            shared = max(node.known, min(common_depth(node.path, after), node.depth))
            for depth in range(node.above + 1, node.depth + 1 if node.n else 0):
                end = depth == node.depth
                upper = parent if depth == node.above + 1 else node
                yield (prefix(node.path, depth), depth, prefix(node.path, depth - 1), upper.first if depth - 1 > shared else None,
                       depth <= shared, node.n, node.first, self._new_children(node) if end else int(depth + 1 > node.known),
                       node.leaves, int(node.saved[depth - node.above - 1]), node.ends if end else None)

    @staticmethod
    def _new_children(node: Node) -> int:
        return sum(child.n > 0 and child.known <= node.depth for child in node.children)


def _paths(turns: Iterable[tuple]) -> Iterator[tuple]:
    """``(id, path, chars)`` of each conversation from its turns in order."""
    for key, group in groupby(turns, key=itemgetter(0)):
        path, chars, last = bytearray(), [], b""
        for _, _, digest, n_chars in group:
            if digest is not None:
                last = hashlib.md5(last + digest, usedforsecurity=False).digest()
                path += last
                chars.append(n_chars)
        yield key, bytes(path), np.array(chars, np.int64).tobytes()


def _distinct(conversations: Iterable[tuple]) -> Iterator[tuple]:
    """``(path, chars, n, first, ends)`` of each distinct string from rows sorted by path and identifier."""
    for path, group in groupby(conversations, key=itemgetter(1)):
        n, first, ends = 0, None, JoinedDigest(",")
        for key, _, chars in group:
            n, first = n + 1, key if first is None else first
            ends.add(key)
        yield path, chars, n, first, ends.hexdigest()


def _tries(strings: Iterable[tuple]) -> Iterator[tuple]:
    """The expanded nodes of each range, from strings sorted by range and path; those with no members are neighbours."""
    for _, group in groupby(strings, key=itemgetter(0)):
        trie, before, after, seen = ZFastTrie(), b"", b"", False
        for _, path, chars, n, first, ends in group:
            if n or seen:
                trie.insert(path, np.frombuffer(chars, np.int64), n, first, ends)
                after = b"" if n else path
            else:
                before = path
            seen = True
        yield from trie.expand(before, after)


def _mapped(df: DataFrame, step: Callable[[Iterable[tuple]], Iterator[tuple]], fields: list[T.StructField]) -> DataFrame:
    schema = T.StructType(fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(step(rows(batches)), arrow)

    return df.mapInArrow(run, schema)


def _with_neighbours(strings: DataFrame) -> DataFrame:
    """Add to each range the last string of the range before and the first of the one after, with no members."""
    edge = F.struct("path", "chars")
    ranges = strings.groupBy("part").agg(F.min(edge).alias("low"), F.max(edge).alias("high"))
    order = Window.orderBy("part")  # one row per range
    ranges = ranges.select("part", F.array(F.lag("high").over(order), F.lead("low").over(order)).alias("near"))
    near = ranges.select("part", F.explode(F.array_compact("near")).alias("near")).select("part", "near.path", "near.chars", F.lit(0).cast("long").alias("n"))
    return strings.unionByName(near, allowMissingColumns=True)


def conversation_trie(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text", ids: DataFrame | None = None, pieces: int = 32) -> DataFrame:
    """One row for each distinct opening of a conversation, from none of its turns to all.

    ``first`` is the smallest identifier among the ``n_convs`` conversations
    that start with the ``depth`` turns of the node, ``parent_first`` that of
    the node one turn up (null at the root).  ``n_children`` nodes are one
    turn longer.  ``n_leaves`` and ``saved_chars`` cover the node and all below
    it: nodes without children, and characters that need not be stored
    again because conversations share them.  ``ends_sha256`` digests the
    comma-joined identifiers of the conversations that end at the node.

    Turns are ordered by number, missing numbers first, and equal in role and
    text or different; nulls count as empty.  ``ids`` may name conversations
    without any turn.  Rows without an identifier are left out, other columns
    are not read, and without conversations there are no rows.

    Texts are never exchanged, only their digests.  ``pieces``: how many tasks
    share the children of one node when they look up their parent.
    """
    known = turns.where(F.col(id_col).isNotNull())
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    steps = known.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                         F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
                         F.length(text).cast("long").alias("n_chars"))
    if ids is not None:
        steps = steps.unionByName(ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")), allowMissingColumns=True)
    key = steps.schema["id"]
    as_first = T.StructField("first", key.dataType)
    binary, long, text = T.BinaryType(), T.LongType(), T.StringType()
    paths = _mapped(steps.repartition("id").sortWithinPartitions("id", "turn", "digest"), _paths,
                    [key, T.StructField("path", binary), T.StructField("chars", binary)])
    strings = _mapped(paths.repartition("path").sortWithinPartitions("path", "id"), _distinct,
                      [T.StructField("path", binary), T.StructField("chars", binary), T.StructField("n", long), as_first,
                       T.StructField("ends", text)])
    # The ranges are stored, so that all later steps see the same ones.
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(strings.repartitionByRange(ranges, "path").select(F.spark_partition_id().alias("part"), "*"), "trie-ranges")
    nodes = stored(_mapped(_with_neighbours(dealt).repartition("part").sortWithinPartitions("part", "path"), _tries, [
        T.StructField("node", binary), T.StructField("depth", long), T.StructField("parent", binary),
        T.StructField("parent_first", key.dataType), T.StructField("shared", T.BooleanType()), T.StructField("n_convs", long), as_first,
        *(T.StructField(c, long) for c in ("n_children", "n_leaves", "saved_chars")), T.StructField("ends", text)]), "trie-nodes")

    shared = nodes.where("shared").groupBy("node", "depth", "parent").agg(
        F.min("first").alias("first"), F.max("ends").alias("ends"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")))
    every = nodes.where(~F.col("shared")).drop("shared").unionByName(shared, allowMissingColumns=True)
    # A node may have very many children, so its row is repeated and they are dealt out over the copies.
    above = shared.select(F.col("node").alias("parent"), F.col("first").alias("above_first"),
                          F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece"))
    lone = every.where(F.col("parent_first").isNull() & F.col("parent").isNotNull())
    lone = lone.withColumn("piece", F.pmod(F.xxhash64("node"), F.lit(pieces)).cast("int")).join(above, ["parent", "piece"])
    placed = every.where(F.col("parent_first").isNotNull() | F.col("parent").isNull()).unionByName(
        lone.withColumn("parent_first", F.col("above_first")).select(every.columns))
    return placed.select("first", "depth", "parent_first", "n_convs", "n_children", "n_leaves", "saved_chars",
                         F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256"))
