"""Group near copies by MinHash signatures in an inverted index and exact set overlap.

A signature has one coordinate for each of many orders of all shingles: the
first shingle of the text in that order.  Texts that share most shingles agree
in most coordinates.  Every text is posted under its rarest coordinate-value
pairs, so many that two texts with enough equal coordinates must meet there;
very common values, such as those of a licence text, are skipped.  Where texts
meet, all their coordinates are compared, and what they are thought to share is
then confirmed on the full sets of shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.batches import by_text_size
from leadlens.llm.components import connected_components
from leadlens.llm.hot_keys import join_counted, with_likely_partner
from leadlens.llm.store import stored

COORDINATES = 64
#: Odd factors; each one puts all 64-bit hashes into an order of its own.
FACTORS = np.random.default_rng(42).integers(0, 1 << 63, COORDINATES, np.uint64) << np.uint64(1) | np.uint64(1)
BUCKETS = 1 << 16


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; of the whole text if it has fewer."""
    words = text.lower().split() if text else []  # on bytes, both know ASCII only
    if not words:
        return np.empty(0, np.uint64)
    joined, size = b" ".join(words), min(size, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)[:len(words) - size + 1].tolist()
    hash64 = xxhash.xxh64_intdigest
    return np.unique(np.array([hash64(joined[a:b]) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64))


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest hash in each of the orders that ``FACTORS`` give."""
    found = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(values), 1 << 14):
        np.minimum(found, (values[k:k + (1 << 14)] * FACTORS[:, None]).min(axis=1), out=found)
    return found


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``key`` of the shingle set and ``signature`` of every document; no key without words."""
    schema = T.StructType([docs.schema["id"], T.StructField("n_shingles", T.LongType()), T.StructField("key", T.BinaryType()),
                           T.StructField("signature", T.BinaryType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            sizes, keys, signatures = [], [], []
            for text in batch.column("text"):
                values = shingles(text.as_py(), shingle_words)
                sizes.append(len(values))
                keys.append(hashlib.md5(values, usedforsecurity=False).digest() if len(values) else None)
                signatures.append(signature(values).tobytes() if len(values) else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(signatures, pa.binary())], ["id", "n_shingles", "key", "signature"])

    return docs.mapInArrow(compute, schema)


def _tokens(batch: pa.RecordBatch) -> np.ndarray:
    """One row of coordinate-value pairs per signature, each pair mixed into one number."""
    values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint64).reshape(-1, COORDINATES)
    mixed = (values ^ FACTORS) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)


def _frequencies(nodes: DataFrame) -> np.ndarray:
    """How often coordinate-value pairs occur, added up in a fixed number of buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            found += np.bincount((_tokens(batch) % np.uint64(BUCKETS)).ravel().astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": found[used]})

    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in nodes.select("signature").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def _postings(nodes: DataFrame, min_matches: int) -> DataFrame:
    """``token``, ``node`` and one byte of each coordinate, under the rarest pairs of each signature.

    Signatures that agree in ``min_matches`` coordinates share a token, as each
    leaves out fewer than that many, in an order that is the same for all.
    """
    frequency = _frequencies(nodes)
    schema = T.StructType([T.StructField("token", T.LongType()), nodes.schema["node"], T.StructField("sketch", T.BinaryType())])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = COORDINATES - min_matches + 1
        for batch in batches:
            tokens = np.sort(_tokens(batch), axis=1)
            order = np.argsort(frequency[(tokens % np.uint64(BUCKETS)).astype(np.int64)], axis=1, kind="stable")[:, :kept]
            rarest = np.take_along_axis(tokens, order, axis=1).ravel().view(np.int64)
            raw = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, COORDINATES, 8)[:, :, 6]
            rows = pa.array(np.repeat(np.arange(batch.num_rows), kept))
            small = pa.array([row.tobytes() for row in raw], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(rarest), batch.column("node").take(rows), small.take(rows)],
                                             ["token", "node", "sketch"])

    return nodes.select("node", "signature").mapInArrow(post, schema)


def _linked_in_groups(rows: DataFrame, group: str, size: str, limit: int, find: Callable[[list], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links ``(a, b)`` that ``find`` reports among the rows ``(group, node, content)`` of each group.

    ``size`` is what a row adds to its group.  A group above ``limit`` is cut
    into blocks, and every two blocks are searched in a task of their own, so
    what is held at once is bounded and no link is missed.  Groups of one row
    have no links.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("members"), F.sum(size).alias("total")).where("members > 1")
    blocks = F.ceil(F.col("total") / limit).cast("int")
    cut = (rows.drop(size).join(sizes, group)
           .select(group, "node", "content", F.pmod(F.xxhash64("node"), blocks).cast("int").alias("own"),
                   F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
           .select(group, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "content"))
    kind = rows.schema["node"].dataType

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, contents in _groups(batches):
            pairs = np.array(list(find(contents)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(side)) for side in pairs.T], ["a", "b"])

    return (cut.repartition(group, "i", "j").sortWithinPartitions(group, "i", "j")
            .mapInArrow(link, T.StructType([T.StructField("a", kind), T.StructField("b", kind)])))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """``node`` and ``content`` of all rows that agree in the first three columns, from sorted rows."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
        start = 0
        for i, key in enumerate(keys):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield _joined(held)
                held, start, last = [], i, key
        held.append(batch.slice(start))
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> tuple[pa.Array, list[bytes]]:
    return pa.concat_arrays([p.column(3) for p in parts]), [c for p in parts for c in p.column(4).to_pylist()]


def _spanning(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever ``near`` connects; members that are connected already are skipped."""
    rest = np.arange(n)
    while len(rest):
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and len(rest):
            member = waiting.pop()
            found = near(member, rest)
            yield from ((member, int(other)) for other in rest[found])
            waiting += rest[found].tolist()
            rest = rest[~found]


def similar_signatures(contents: list[bytes], min_matches: int) -> Iterator[tuple[int, int]]:
    """Links between members whose signatures agree in at least ``min_matches`` coordinates."""
    table = np.frombuffer(b"".join(contents), np.uint8).reshape(len(contents), -1)
    return _spanning(len(table), lambda member, rest: (table[rest] == table[member]).sum(axis=1) >= min_matches)


def overlapping_sets(contents: list[bytes], min_percent: int) -> Iterator[tuple[int, int]]:
    """Links between members whose sets share at least ``min_percent`` of their union."""
    sets = [np.frombuffer(c, np.uint64) for c in contents]
    sizes = np.array([len(s) for s in sets])
    value = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(value, kind="stable")]  # the members with each value
    counts = np.bincount(value)
    starts = np.cumsum(counts) - counts

    def near(member: int, rest: np.ndarray) -> np.ndarray:
        own = value[ends[member] - sizes[member]:ends[member]]
        lengths = counts[own]
        places = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[places], minlength=len(sets))[rest]
        return 100 * shared >= min_percent * (sizes[member] + sizes[rest] - shared)

    return _spanning(len(sets), near)


def _full_sets(docs: DataFrame, families: DataFrame, shingle_words: int) -> DataFrame:
    """``root``, ``node``, ``content`` and ``n_shingles``: the shingle sets of texts that may have near copies."""
    rows = with_likely_partner(docs.withColumnRenamed("id", "node"), families, "node").join(families, "node")
    schema = T.StructType([families.schema["root"], families.schema["node"], T.StructField("content", T.BinaryType()),
                           T.StructField("n_shingles", T.LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            sets = [shingles(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("root"), batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary()),
                                              pa.array([len(s) for s in sets], pa.int64())], schema.names)

    return rows.select("root", "node", "text").mapInArrow(compute, schema)


def group_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                        min_percent: int = 80, min_matches: int | None = None) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component``.

    Documents are linked if their sets of ``shingle_words``-word shingles share
    at least ``min_percent`` of their union, and ``component`` is the smallest
    identifier that links lead to.  ``min_matches`` of the 64 coordinates must
    agree before full sets are compared.  By default it lies 5.5 standard
    deviations below what a pair at the limit has on average, so that about
    one such pair in a million is overlooked.

    Documents without words stay alone.  Equal sets, those of repeated rows too, meet
    as one before any comparison.  Rows with the same identifier count as one
    document.  A row without an identifier gets the component of its copies, and
    null if it has none.  Other columns are not read.
    """
    share = min_percent / 100
    if min_matches is None:
        min_matches = max(1, int(COORDINATES * share - 5.5 * (COORDINATES * share * (1 - share)) ** 0.5))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = stored(sketches(rows, shingle_words), "sketches")
    keys = found.where(F.col("key").isNotNull()).groupBy("key", "signature").agg(F.min("id").alias("node"), F.count("*").alias("count"))
    keys = stored(keys, "distinct-sets")
    nodes = keys.where(F.col("node").isNotNull())

    alike = _linked_in_groups(_postings(nodes, min_matches).select("token", "node", F.col("sketch").alias("content"), F.lit(1).alias("one")),
                              "token", "one", 4096, lambda contents: similar_signatures(contents, min_matches))
    families = stored(connected_components(alike), "families")
    sets = stored(_full_sets(rows, families, shingle_words), "full-sets")
    links = _linked_in_groups(sets, "root", "n_shingles", 1 << 20, lambda contents: overlapping_sets(contents, min_percent))
    roots = connected_components(links)

    named = keys.join(roots, "node", "left").select("key", "count", F.coalesce("root", "node").alias("component"))
    sized = found.select("id", "n_shingles", "key")
    return (join_counted(sized, named, "key").drop("key")
            .unionByName(sized.where(F.col("key").isNull()).select("id", "n_shingles", F.col("id").alias("component"))))
