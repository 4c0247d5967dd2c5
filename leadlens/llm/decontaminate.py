"""Find passages of benchmark texts in documents with Wu-Manber multi-pattern search.

The search works on words: a block is the last two words under the cursor.  A
shift table says how far the cursor can move without missing a pattern.  Where
it can't move, the hash of the words up to the cursor selects a bucket of
patterns, and each of these is compared word by word.
"""

from __future__ import annotations

import math
import uuid
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.store import release, stored
from leadlens.llm.worker_cache import once_per_worker

#: Maps A-Z to lower case and every ASCII character that isn't part of a word to a blank.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def benchmark_words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters in UTF-8 text."""
    return text.translate(WORD_BYTES).split() if text else []


class PatternSearch:
    """Wu-Manber search for all stretches of ``length`` words in some texts.

    The texts stay one list of words, and every table holds numbers only: some
    20 bytes per word, whatever the length.  Bucket hashes cover the whole
    stretch, so texts written from one template don't crowd a bucket.
    """

    def __init__(self, texts: list[tuple[str | None, list[bytes]]], length: int):
        self.length, self.block = length, min(2, length)
        self.items, self.first = [item for item, _ in texts], [0]
        self.words: list[bytes] = []
        size = sum(len(words) for _, words in texts)
        self.mask = (1 << (2 * size).bit_length()) - 1
        self.shift = bytearray([min(length - self.block + 1, 255)]) * (self.mask + 1)
        self.bucket = array("i", [0]) * (self.mask + 1)  # the end of a stretch with this hash
        self.next_in_bucket = array("i", [0]) * (size + 1)
        self.next_equal = array("i", [0]) * (size + 1)
        for _, words in texts:
            self._add(words)

    def _add(self, words: list[bytes]) -> None:
        offset = len(self.words)
        self.words += words
        self.first.append(len(self.words))
        for end in range(self.block, len(words) + 1):
            slot = hash(tuple(words[end - self.block:end])) & self.mask
            self.shift[slot] = min(self.shift[slot], max(self.length - end, 0))
            if end < self.length:
                continue
            stretch, place = words[end - self.length:end], offset + end
            equal = self._find(stretch)
            if not equal:
                slot = hash(tuple(stretch)) & self.mask
                self.next_in_bucket[place], self.bucket[slot] = self.bucket[slot], place
            elif max(equal, self.next_equal[equal]) <= offset:  # once per text
                self.next_equal[place], self.next_equal[equal] = self.next_equal[equal], place

    def _find(self, stretch: list[bytes]) -> int:
        """Where the first equal stretch ends; 0 if there is none."""
        place = self.bucket[hash(tuple(stretch)) & self.mask]
        while place and self.words[place - self.length:place] != stretch:
            place = self.next_in_bucket[place]
        return place

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Start in ``words`` and place in the texts of every stretch that both have, from left to right."""
        end, shift, mask, size, length = self.length, self.shift, self.mask, self.block, self.length
        while end <= len(words):
            step = shift[hash(tuple(words[end - size:end])) & mask]
            if not step and (place := self._find(words[end - length:end])):
                yield end - length, place
            end += step or 1

    def holders(self, place: int) -> Iterator[str]:
        """The identifiers of the texts that have the stretch at this place."""
        while place:
            item = self.items[bisect_left(self.first, place) - 1]
            if item is not None:
                yield item
            place = self.next_equal[place]


def build_searches(texts: list[tuple[str | None, bytes | None]], window: int) -> list[PatternSearch]:
    """One search for full windows, and one per length of the texts shorter than a window."""
    by_length: dict[int, list[tuple[str | None, list[bytes]]]] = defaultdict(list)
    for item, text in texts:
        words = benchmark_words(text)
        if words:
            by_length[min(window, len(words))].append((item, words))
    return [PatternSearch(own, length) for length, own in sorted(by_length.items())]


def merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping or touching spans joined, as a flat list of starts and ends."""
    merged: list[int] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return merged


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                            max_block_bytes: int = 16 << 20) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``n_hit``, ``spans``, ``items``.

    A benchmark text is searched as all its windows of ``window`` words, or as a
    whole if it is shorter.  ``n_hit`` counts the document's words inside any
    occurrence, ``spans`` has their merged positions as starts and ends, and
    ``items`` the identifiers, as sorted strings, of the texts with
    occurrences.

    Null and empty texts have no words and match nothing, in documents and
    benchmark alike.  Benchmark rows without identifier still mark words; rows
    that share an identifier count as one item.  Documents are judged row by
    row.  Other columns are not read.

    The benchmark is searched in blocks of about ``max_block_bytes`` of text, each
    of them one pass over the documents.  What a pass finds is stored before the
    next one starts, so neither a task nor the driver holds more than a block.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / max_block_bytes))
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                        F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(n_blocks):
        texts = [tuple(row) for row in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()]
        last = block == n_blocks - 1
        searched = _search_block(found, texts, window, last)
        if not last:
            searched = stored(searched, "searched")
            if block:
                release(docs.sparkSession, found)
        found = searched
    return found


def _search_block(found: DataFrame, texts: list, window: int, last: bool) -> DataFrame:
    schema = T.StructType([f for f in found.schema if not (last and f.name == "text")])
    block = uuid.uuid4().hex

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = once_per_worker("benchmark searches", block, lambda: build_searches(texts, window))
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            n_words, n_hit, spans, items = [], [], [], []
            for text, old_spans, old_items in zip(columns["text"], columns["spans"], columns["items"]):
                words = benchmark_words(text.as_py())
                hits = old_spans.as_py()
                hits, hit_items = list(zip(hits[::2], hits[1::2])), set(old_items.as_py())
                for one in searches:
                    seen = list(one.occurrences(words))
                    hits += [(start, start + one.length) for start, _ in seen]
                    for place in {place for _, place in seen}:
                        hit_items.update(one.holders(place))
                merged = merge_spans(hits)
                n_words.append(len(words))
                n_hit.append(sum(merged[1::2]) - sum(merged[::2]))
                spans.append(merged)
                items.append(sorted(hit_items))
            columns |= {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
                        "spans": pa.array(spans, pa.list_(pa.int32())), "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in schema.names})

    return found.mapInArrow(search, schema)


def is_contaminated(min_share: float = 0.05):
    """Whether at least ``min_share`` of a document's words, and at least one, are hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / min_share) >= F.col("n_words"))
