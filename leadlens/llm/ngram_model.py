"""Score texts with a smoothed n-gram model that is learned and queried in shards.

The model knows which words follow one word and, at a higher order, which ones
follow two or more.  For each length of context it is a trie in shards.  A shard holds some of the contexts with
the words that follow them, as Elias-Fano sequences in memory-mapped files:
the contexts, pointers to where each one's followers start, and the followers
themselves, offset by their context so that the whole level ascends.  A lookup
finds the context and then searches for the follower inside its range.

Texts travel in batches.  A batch sends each distinct word and each distinct
context with its followers once, with its count in the training texts, and gets totals and probabilities back.
No task and no machine ever holds the whole model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.batches import by_text_size
from leadlens.llm.elias_fano import EliasFano, mapped
from leadlens.llm.store import stored

END, START = b" ", b"  "  # not words: those hold no blank
FOLLOWER_BITS = 40  # tell apart the words that follow one context
CODE_STEPS = 256  # codes of probabilities per power of ten
BATCH_BYTES = 6 << 20
TEXT_LEVEL = 5  # of compression: texts are stored once and exchanged once


def squeeze(values: np.ndarray | bytes, level: int = 1) -> bytes:
    """Compressed bytes, with their length in front."""
    data = values if isinstance(values, bytes) else values.tobytes()
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", level).compress(data, asbytes=True)


def unsqueeze(data: bytes, kind: type = np.uint8) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True), kind)


def encode(chances: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit steps of their logarithm; 0 stands for zero."""
    with np.errstate(divide="ignore"):
        steps = np.rint(-np.log10(chances) * CODE_STEPS) + 1
    return np.where(chances > 0, np.clip(steps, 1, 65535), 0).astype(np.uint16)


def decode(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** ((1.0 - codes) / CODE_STEPS), 0.0)


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each pair of hashes, their order included."""
    value = first * np.uint64(0x9E3779B97F4A7C15) + second
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


class Trie:
    """Contexts and their followers, from sorted distinct (context, follower) pairs with counts."""

    def __init__(self, contexts: np.ndarray, followers: np.ndarray, counts: np.ndarray, discount: float):
        starts = np.flatnonzero(np.append(True, np.diff(contexts) != 0)) if len(contexts) else np.empty(0, np.int64)
        self.contexts = EliasFano(contexts[starts])
        self.pointers = EliasFano(np.append(starts, len(contexts)))
        sizes = np.diff(np.append(starts, len(contexts)))
        rank = np.repeat(np.arange(len(starts), dtype=np.uint64), sizes)
        self.followers = EliasFano((rank << np.uint64(FOLLOWER_BITS)) | followers)
        totals = np.add.reduceat(counts, starts) if len(starts) else counts
        self.codes = mapped(encode((counts - discount) / np.repeat(totals, sizes)))
        self.totals, self.discount = mapped(totals), discount

    def lookup(self, contexts: np.ndarray, sizes: np.ndarray, followers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what each pair gets by itself, and of what each context leaves to all words."""
        node = self.contexts.find(contexts)
        known = np.flatnonzero(node >= 0)
        rest = np.ones(len(contexts))
        n_followers = (self.pointers[node[known] + 1] - self.pointers[node[known]]).astype(np.int64)
        rest[known] = self.discount * n_followers / self.totals[node[known]]
        node = np.repeat(node, sizes)
        asked = np.flatnonzero(node >= 0)
        at = self.followers.find((node[asked].astype(np.uint64) << np.uint64(FOLLOWER_BITS)) | followers[asked])
        codes = np.zeros(len(followers), np.uint16)
        codes[asked[at >= 0]] = self.codes[at[at >= 0]]
        return codes, encode(rest)


class TokenBatch:
    """The words of a batch of texts, numbered, each text closed by an end token."""

    def __init__(self, texts: list[bytes], learn: list[bool], n_shards: int):
        numbers = defaultdict(count(2).__next__, {END: 0, START: 1})
        parts = [self._numbered(text.lower().split(), numbers) for text in texts]  # on bytes, both know ASCII only
        sizes = np.array([len(p) for p in parts])
        self.tokens = np.concatenate(parts)
        self.starts = np.cumsum(sizes) - sizes
        self.text = np.repeat(np.arange(len(texts)), sizes)
        self.learned = np.asarray(learn, bool)[self.text]
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        self.n_shards = n_shards
        self.shards = (self.hashes % np.uint64(n_shards)).astype(np.int64)
        self.order = np.lexsort((self.hashes, self.shards))

    @staticmethod
    def _numbered(words: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
        words.append(END)
        return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all distinct tokens by shard, and how often each occurs in training texts."""
        counts = np.bincount(self.tokens[self.learned], minlength=len(self.hashes))
        return self.hashes[self.order], counts[self.order]

    def _previous(self, tokens: np.ndarray) -> np.ndarray:
        """What stands one token earlier, or the start sign."""
        before = np.append(1, tokens[:-1])
        before[self.starts] = 1
        return before

    def contexts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The context of each token, numbered, and the hashes of all contexts of this length."""
        before = earlier = self._previous(self.tokens)
        hashes = self.hashes
        for _ in range(length - 1):
            earlier = self._previous(earlier)
            longer, number = np.unique(before << 32 | earlier, return_inverse=True)
            hashes = mixed(hashes[longer >> 32], self.hashes[longer & 0xFFFFFFFF])
            before = number
        return before, hashes

    def pairs(self, before: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct contexts by shard, their numbers of followers, the followers and counts, and each token's pair."""
        order = np.lexsort((hashes, hashes % np.uint64(self.n_shards)))
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        short = self.hashes & np.uint64((1 << FOLLOWER_BITS) - 1)
        by_short = np.argsort(short)
        short_rank = np.empty_like(by_short)
        short_rank[by_short] = np.arange(len(by_short))
        pairs, place = np.unique(rank[before] << 32 | short_rank[self.tokens], return_inverse=True)
        contexts, sizes = np.unique(pairs >> 32, return_counts=True)
        counts = np.bincount(place[self.learned], minlength=len(pairs))
        return order[contexts], sizes, short[by_short[pairs & 0xFFFFFFFF]], counts, place


def _by_shard(shards: np.ndarray) -> list[tuple[int, slice]]:
    cuts = np.flatnonzero(np.diff(shards, prepend=-1))
    return [(int(shards[a]), slice(a, b)) for a, b in zip(cuts, [*cuts[1:], len(shards)])]


def _pack(rows: DataFrame) -> DataFrame:
    """Rows of several texts each, so that a batch can be answered as one."""
    schema = T.StructType([T.StructField("batch", T.LongType()), T.StructField("ids", T.ArrayType(rows.schema["id"].dataType)),
                           T.StructField("sizes", T.BinaryType()), T.StructField("texts", T.BinaryType()), T.StructField("learn", T.ArrayType(T.BooleanType()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(by_text_size(batches, max_bytes=BATCH_BYTES)):
            one = lambda name: pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), pa.concat_arrays([batch.column(name)]))
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_pydict({
                "batch": pa.array([first + k]), "ids": one("id"), "sizes": pa.array([squeeze(np.array([len(t) for t in texts]))]),
                "texts": pa.array([squeeze(b"".join(texts), TEXT_LEVEL)]), "learn": one("learn")})

    return rows.mapInArrow(pack, schema)


def _opened(batches: Iterator[pa.RecordBatch], n_shards: int) -> Iterator[tuple[dict, TokenBatch]]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            joined, ends = unsqueeze(row["texts"].as_py()).tobytes(), np.cumsum(unsqueeze(row["sizes"].as_py(), np.int64)).tolist()
            texts = [joined[a:b] for a, b in zip([0, *ends], ends)]
            yield row, TokenBatch(texts, row["learn"].as_py(), n_shards)


def _word_totals(packed: DataFrame, n_shards: int) -> DataFrame:
    """``batch, shard, totals``: for each distinct word of a batch its count in all training texts.

    ``tokens`` and ``distinct`` describe the shard and are set in one of its rows.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tokens in _opened(batches, n_shards):
            hashes, counts = tokens.words()
            parts = _by_shard(tokens.shards[tokens.order])
            yield pa.RecordBatch.from_pydict({
                "batch": pa.array([row["batch"].as_py()] * len(parts)), "shard": pa.array([s for s, _ in parts], pa.int32()),
                "hashes": pa.array([hashes[p].tobytes() for _, p in parts]),
                "counts": pa.array([squeeze(counts[p].astype(np.uint32)) for _, p in parts])})

    def answer(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
        counts = np.concatenate([unsqueeze(x, np.uint32) for x in table.column("counts").to_pylist()])
        _, place = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(place, weights=counts).astype(np.int64)
        replies = np.split(totals[place], np.cumsum([len(h) for h in hashes])[:-1])
        once = lambda n: pa.array([int(n)] + [0] * (table.num_rows - 1), pa.int64())
        return pa.table({"batch": table.column("batch"), "shard": table.column("shard"),
                         "totals": pa.array([squeeze(r) for r in replies]), "tokens": once(totals.sum()), "distinct": once((totals > 0).sum())})

    return (packed.mapInArrow(ask, "batch long, shard int, hashes binary, counts binary")
            .groupBy("shard").applyInArrow(answer, "batch long, shard int, totals binary, tokens long, distinct long"))


def _follower_chances(packed: DataFrame, n_shards: int, discount: float, length: int) -> DataFrame:
    """``batch, shard, own, rest``: codes for each distinct follower of a context of ``length`` tokens, and each context."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tokens in _opened(batches, n_shards):
            before, hashes = tokens.contexts(length)
            contexts, sizes, followers, counts, _ = tokens.pairs(before, hashes)
            hashes = hashes[contexts]
            parts = _by_shard((hashes % np.uint64(n_shards)).astype(np.int64))
            edge = np.append(0, np.cumsum(sizes))
            inner = [slice(edge[p.start], edge[p.stop]) for _, p in parts]
            yield pa.RecordBatch.from_pydict({
                "batch": pa.array([row["batch"].as_py()] * len(parts)), "shard": pa.array([s for s, _ in parts], pa.int32()),
                "contexts": pa.array([hashes[p].tobytes() for _, p in parts]),
                "sizes": pa.array([squeeze(sizes[p].astype(np.uint32)) for _, p in parts]),
                "low": pa.array([followers[p].astype(np.uint32).tobytes() for p in inner]),
                "high": pa.array([(followers[p] >> np.uint64(32)).astype(np.uint8).tobytes() for p in inner]),
                "counts": pa.array([squeeze(counts[p].astype(np.uint32)) for p in inner])})

    def answer(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]
        small = lambda name: [unsqueeze(x, np.uint32) for x in table.column(name).to_pylist()]
        contexts, sizes, counts = read("contexts", np.uint64), small("sizes"), np.concatenate(small("counts"))
        followers = np.concatenate(read("high", np.uint8)).astype(np.uint64)
        followers <<= np.uint64(32)
        followers |= np.concatenate(read("low", np.uint32))
        distinct, rank = np.unique(np.concatenate(contexts), return_inverse=True)
        pairs = np.repeat(rank.astype(np.uint64) << np.uint64(FOLLOWER_BITS), np.concatenate(sizes))
        pairs |= followers
        pairs, counts = pairs[counts > 0], counts[counts > 0]
        order = np.argsort(pairs)
        pairs, counts = pairs[order], counts[order]
        del order, rank  # a shard's arrays are what fills a worker's memory
        first = np.flatnonzero(np.append(True, np.diff(pairs) != 0)) if len(pairs) else np.empty(0, np.int64)
        pairs, counts = pairs[first], np.add.reduceat(counts, first, dtype=np.int64) if len(first) else counts.astype(np.int64)
        trie = Trie(distinct[pairs >> np.uint64(FOLLOWER_BITS)], pairs & np.uint64((1 << FOLLOWER_BITS) - 1), counts, discount)
        del pairs, counts, first
        asked = np.split(followers, np.cumsum([s.sum() for s in sizes])[:-1].astype(np.int64))
        replies = [tuple(map(squeeze, trie.lookup(*question))) for question in zip(contexts, sizes, asked)]
        return pa.table({"batch": table.column("batch"), "shard": table.column("shard"),
                         "own": pa.array([own for own, _ in replies]), "rest": pa.array([rest for _, rest in replies])})

    return (packed.mapInArrow(ask, "batch long, shard int, contexts binary, sizes binary, low binary, high binary, counts binary")
            .groupBy("shard").applyInArrow(answer, "batch long, shard int, own binary, rest binary"))


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                discount: float = 0.75, word_weight: float = 0.1, order: int = 2) -> DataFrame:
    """Learn an n-gram model from the rows where ``learn`` holds and score every row with it.

    Returns ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
    ``score``.  Tokens are the words, with A-Z in lower case, and one end per
    text; a known one occurs in the training texts.  ``base_score`` is the log10
    probability of the tokens one by one, with half a count added to each
    distinct token and to an unknown one.  ``score`` is that of the n-gram
    model.  It starts from the base and takes in contexts of one token, then of
    two, up to ``order`` - 1: counts less ``discount``, and what this frees given to
    all words as the shorter context has them.  A context never seen changes
    nothing.  The base is mixed in once more with ``word_weight``.  Probabilities
    after a context are rounded to steps of 1/256 of a power of ten.  Each order
    above two exchanges about twice the size of the texts in addition.

    Null and empty texts are an end alone.  Without training texts both scores
    rest on the base.  A null ``learn`` counts as false, and rows may repeat.
    Other columns are not read.
    """
    n_shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    packed = stored(_pack(rows), "text-batches")  # batches are numbered by partition, so they are made only once
    totals = stored(_word_totals(packed, n_shards), "word-totals")
    n_learned, n_distinct = (n or 0 for n in totals.agg(F.sum("tokens"), F.sum("distinct")).first())
    placed = packed.repartition(n_shards, "batch")
    gathered = lambda answers, *names: answers.groupBy("batch").agg(
        F.array_sort(F.collect_list(F.struct("shard", *names))).alias(names[0]))
    answered = placed.join(gathered(totals, "totals"), "batch")
    for length in range(1, order):
        chances = gathered(_follower_chances(placed, n_shards, discount, length), "own", "rest")
        answered = answered.join(chances.withColumnRenamed("own", f"after_{length}"), "batch")
    schema = T.StructType([rows.schema["id"], *(T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")),
                           *(T.StructField(n, T.DoubleType()) for n in ("base_score", "score"))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tokens in _opened(batches, n_shards):
            joined = lambda column, name, kind: np.concatenate([unsqueeze(part[name], kind) for part in row[column].as_py()])
            counts = np.empty(len(tokens.hashes), np.int64)
            counts[tokens.order] = joined("totals", "totals", np.int64)
            alone = (counts + 0.5) / (n_learned + 0.5 * (n_distinct + 1))
            base = chance = alone[tokens.tokens]
            for length in range(1, order):
                before, hashes = tokens.contexts(length)
                contexts, *_, place = tokens.pairs(before, hashes)
                rest = np.zeros(len(hashes))
                rest[contexts] = decode(joined(f"after_{length}", "rest", np.uint16))
                own = decode(joined(f"after_{length}", "own", np.uint16))
                chance = own[place] + rest[before] * chance
            ids = row["ids"].values
            total = lambda weights: np.bincount(tokens.text, weights=weights, minlength=len(ids))
            yield pa.RecordBatch.from_pydict({
                "id": ids, "n_tokens": pa.array(total(None).astype(np.int64)),
                "n_known": pa.array(total(counts[tokens.tokens] > 0).astype(np.int64)),
                "train_tokens": pa.array(np.full(len(ids), n_learned, np.int64)),
                "base_score": pa.array(total(np.log10(base))),
                "score": pa.array(total(np.log10((1 - word_weight) * chance + word_weight * base)))})

    return answered.mapInArrow(score, schema)
