"""Walk through sorted Arrow batches group by group, holding one batch at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def record_batches(found: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of up to ``size`` rows."""
    held: list[tuple] = []
    for row in found:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


class JoinedDigest:
    """SHA-256 of parts joined by a separator, without holding the joined text."""

    def __init__(self, separator: str) -> None:
        self._hash, self._separator, self._empty = hashlib.sha256(), separator.encode(), True

    def add(self, part: Any) -> None:
        if not self._empty:
            self._hash.update(self._separator)
        self._hash.update(str(part).encode("utf-8", "surrogatepass"))
        self._empty = False

    def hexdigest(self) -> str:
        return self._hash.hexdigest()
