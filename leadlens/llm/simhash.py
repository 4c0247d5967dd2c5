"""Group near-duplicate documents by SimHash fingerprints and covering hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.batches import by_text_size
from leadlens.llm.components import connected_components
from leadlens.llm.store import stored

BITS = 64
HASH_SEED = 42
SLICE = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The bits that more than half of the shingles' hashes have set; 0 without words."""
    words = text.lower().split() if text else []  # on bytes, both know ASCII only
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    hash64, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, len(starts), SLICE):
        hashes = np.array([hash64(joined[a:b], HASH_SEED) for a, b in zip(starts[k:k + SLICE], ends[k:k + SLICE])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint``, a signed 64-bit number, for every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            found = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "fingerprint": pa.array(found.view(np.int64))})

    return rows.mapInArrow(compute, schema)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one hides all differences of any pair within ``radius``.

    Every bit position gets a non-zero vector of ``radius + 1`` binary digits, and
    every such vector v gives a mask of the positions whose vector has an odd
    product with v.  At most ``radius`` differing positions leave some v whose
    products with all of them are even, so its mask has none of them.
    """
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [sum(1 << i for i, u in enumerate(vectors) if (u & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[np.uint64, np.uint64]]:
    """Pairs within ``radius`` bits that connect whatever such pairs connect, one fewer than nodes at most."""
    links, rest = [], values.view(np.uint64)
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            value = waiting.pop()
            near = np.bitwise_count(rest ^ value) <= radius
            if near.any():
                reached, rest = rest[near], rest[~near]
                links += [(value, other) for other in reached]
                waiting += list(reached)
    return links


def link_fingerprints(nodes: DataFrame, max_distance: int, block: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits.

    Fingerprints that agree under a mask share a bucket.  A bucket of more than
    ``block`` members is cut into blocks, and every pair of blocks is compared
    in a group of its own, so groups are bounded and no pair is missed.
    """
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in covering_masks(max_distance)]
    tables = F.array(*(F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                       for k, mask in enumerate(signed)))
    rows = nodes.select("fingerprint", F.inline(tables))
    shared = rows.groupBy("table", "key").count().where(F.col("count") > 1)
    n_blocks = F.ceil(F.col("count") / block).cast("int")
    groups = (rows.join(shared.hint("merge"), ["table", "key"])
              .select("table", "key", "fingerprint", F.pmod(F.xxhash64("fingerprint"), n_blocks).cast("int").alias("own"),
                      F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"))
              .select("table", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
              .repartition("table", "key", "i", "j").sortWithinPartitions("table", "key", "i", "j"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 5
        for batch in _with_end(batches):
            columns = held if batch is None else [np.concatenate((old, new.to_numpy())) for old, new in zip(held, batch.columns)]
            starts = np.flatnonzero(np.any([np.diff(c, prepend=c[:1] - 1) != 0 for c in columns[:4]], axis=0))
            if not len(starts):
                continue
            ends = [*starts[1:], len(columns[0])] if batch is None else starts[1:]
            links = [pair for a, b in zip(starts, ends) for pair in spanning_links(columns[4][a:b], max_distance)]
            held = [c[starts[-1]:] for c in columns]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return groups.mapInArrow(link, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                          max_distance: int = 4) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` and ``component``.

    Documents whose fingerprints differ in ``max_distance`` bits or fewer are
    linked, and ``component`` is the smallest identifier that links lead to.

    Null, empty and blank texts have fingerprint zero and are linked like any
    others.  Equal texts, repeated rows too, meet as one fingerprint before any
    comparison, however many they are.  A component in which no row has an
    identifier is null.  Other columns are not read.

    All joins exchange both sides, so the Spark driver's memory does not grow
    with the number of texts.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(link_fingerprints(nodes.select("fingerprint"), max_distance))
    placed = nodes.join(roots.hint("merge"), nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.join(placed.groupBy("root").agg(F.min("first").alias("component")).hint("merge"), "root").select("fingerprint", "component")
    return prints.join(named.hint("merge"), "fingerprint").select("id", "fingerprint", "component")
