"""Remove passages that occur more than once in a corpus, by level-wise doubling.

Windows of a quarter of the wanted length are looked at first.  Only those
that occur again are extended to twice their length, and only what still
occurs again is extended to the full length.  Of the shortest windows a sample
is enough: the one with the smallest hash among neighbours.  Equal passages
have equal neighbours, so each of them holds the same sampled window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.batches import by_text_size
from leadlens.llm.word_windows import TOP, WordWindows, local_minima

BATCH_BYTES = 1 << 20


def _listed(batch: pa.RecordBatch, words: WordWindows) -> np.ndarray:
    """The word numbers that the ``starts`` column names, over all texts of the batch."""
    starts = batch.column("starts")
    sizes = np.array([0 if s is None else s for s in starts.value_lengths().to_pylist()], np.int64)
    return starts.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.first, sizes)


def _candidates(words: WordWindows, known: np.ndarray | None, length: int, shorter: int, window: int) -> np.ndarray:
    """Start words of the windows of ``length`` that can lie in a repeated passage.

    ``known`` are the starts of repeated windows of ``shorter`` words.
    """
    chosen = np.zeros(len(words) + 1, np.int64)
    if known is None:
        every = np.arange(len(words))
        every = every[words.fits(every, length)]
        values = np.full(len(words), TOP)
        values[every] = words.hashes(every, length)
        return every[local_minima(values, window - length + 1)[every]]
    if length == window:
        np.add.at(chosen, np.maximum(known - (length - shorter), words.first[words.doc[known]]), 1)
        np.add.at(chosen, known + 1, -1)
        at = np.flatnonzero(np.cumsum(chosen)[:-1])
    else:
        before = known - (length - shorter)
        chosen[known] = 1
        chosen[before[before >= words.first[words.doc[known]]]] = 1
        at = np.flatnonzero(chosen[:-1])
    return at[words.fits(at, length)]


def _repeated_windows(texts: DataFrame, length: int, shorter: int, window: int) -> DataFrame:
    """``row`` and ``starts`` of the candidate windows of ``length`` words that occur more than once."""
    n_shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    extends = "starts" in texts.columns

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct hash once, sent to its shard; starts that repeat inside the batch are settled here."""
        for k, batch in enumerate(by_text_size(batches, max_bytes=BATCH_BYTES)):
            words = WordWindows(batch.column("text").to_pylist())
            if not len(words):
                continue
            at = _candidates(words, _listed(batch, words) if extends else None, length, shorter, window)
            rows = batch.column("row").to_numpy()[words.doc[at]]
            starts = (at - words.first[words.doc[at]]).astype(np.int32)
            hashes, one, inverse, count = np.unique(words.hashes(at, length), return_index=True, return_inverse=True, return_counts=True)
            shard = (hashes % np.uint64(n_shards)).astype(np.int32)
            order = np.lexsort((one, shard))
            hashes, one, shard = hashes[order], one[order], shard[order]
            asked = np.where(count[order] > 1, -1, starts[one]).astype(np.int32)
            cuts = np.flatnonzero(np.diff(shard, prepend=-1))
            parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(shard)])]
            settled = count[inverse] > 1
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([*shard[cuts], k % n_shards], pa.int32()),
                "hashes": pa.array([*(hashes[p].tobytes() for p in parts), None], pa.binary()),
                "rows": pa.array([*(rows[one[p]].tobytes() for p in parts), rows[settled].tobytes()], pa.binary()),
                "starts": pa.array([*(asked[p].tobytes() for p in parts), starts[settled].tobytes()], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        """The starts whose hash came from several batches, and the settled ones, bundled by row."""
        parts = {True: ([], [], []), False: ([], [], [])}
        for hashes, rows, starts in zip(*(table.column(c).to_pylist() for c in ("hashes", "rows", "starts"))):
            own = parts[hashes is None]
            own[0].append(np.frombuffer(hashes or b"", np.uint64))
            own[1].append(np.frombuffer(rows, np.int64))
            own[2].append(np.frombuffer(starts, np.int32))
        hashes, rows, starts = (np.concatenate(p) if p else np.empty(0, np.int64) for p in parts[False])
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        again = order[np.append(same, False) | np.append(False, same)] if len(order) else order
        again = again[starts[again] >= 0]
        rows = np.concatenate((rows[again], *parts[True][1])).astype(np.int64)
        starts = np.concatenate((starts[again], *parts[True][2])).astype(np.int32)
        bundle = (rows % n_shards).astype(np.int32)
        order = np.argsort(bundle, kind="stable")
        cuts = np.flatnonzero(np.diff(bundle[order], prepend=-1))
        parts = np.split(order, cuts[1:]) if len(order) else []
        return pa.table({"bundle": pa.array(bundle[order][cuts], pa.int32()),
                         "rows": pa.array([rows[p].tobytes() for p in parts], pa.binary()),
                         "starts": pa.array([starts[p].tobytes() for p in parts], pa.binary())})

    def unbundle(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table.column("rows").to_pylist()), np.int64)
        starts = np.frombuffer(b"".join(table.column("starts").to_pylist()), np.int32)
        order = np.argsort(rows, kind="stable")
        rows, starts = rows[order], starts[order]
        cuts = np.flatnonzero(np.append(True, np.diff(rows) != 0))
        lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(rows)), pa.int32()), pa.array(starts))
        return pa.table({"row": rows[cuts], "starts": lists})

    asked = texts.mapInArrow(ask, "shard int, hashes binary, rows binary, starts binary")
    return (asked.groupBy("shard").applyInArrow(answer, "bundle int, rows binary, starts binary")
            .groupBy("bundle").applyInArrow(unbundle, "row long, starts array<int>"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """One row per document: ``id``, ``text`` of the kept words, ``n_words``, ``n_removed``.

    A word goes if it lies in a window of ``window`` words that also starts
    somewhere else, in another document or the same one; every copy goes.  All
    windows are judged on the texts as they came.  Kept words are joined by
    one blank.

    A null, empty or blank text has no words and an empty result.  Each row is a
    document of its own, so a row that is repeated as a whole loses all its
    windows.  Other columns are not read.

    Tasks exchange 64-bit hashes, each distinct one once per batch of texts, so
    a passage found everywhere stays cheap.  The texts are shuffled once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))
    placed = rows.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row")
    lengths = [-(-window // 4), -(-window // 2), window]
    found = _repeated_windows(rows, lengths[0], 0, window)
    for shorter, length in zip(lengths, lengths[1:]):
        found = _repeated_windows(placed.join(found, "row"), length, shorter, window)
    schema = T.StructType([rows.schema["id"], T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, max_bytes=BATCH_BYTES):
            texts, n_words, n_removed = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = text.as_py().split()
                n_words.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = starts.values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                texts.append(b" ".join(words))
                n_removed.append(n_words[-1] - len(words))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                                              "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    return placed.join(found, "row", "left").mapInArrow(remove, schema)
