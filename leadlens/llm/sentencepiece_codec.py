"""Encode texts with a SentencePiece model and decode them again.

Texts of ordinary length are encoded whole.  Giant ones are cut into parts
that are spread over the cluster; :mod:`leadlens.llm.piece_scan` finds which
pieces cover the cuts, so the joined ids are those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.llm.batches import by_text_size
from leadlens.llm.piece_scan import PieceScan, best_states
from leadlens.llm.store import stored


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file: a local one as this process sees it, or one in any storage that Spark reads."""
    if "://" not in path and os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = 1 << 14, check: bool = False) -> DataFrame:
    """One row per document: ``id`` and ``ids``, the piece ids of the whole text.

    With ``check``, ``same`` says whether the ids decode to the text again; a
    normalising model may change it.  A null text has null ids and an empty one
    has none.  Each row is encoded for itself and other columns are not read.

    Texts of more than ``chunk_chars`` characters are encoded in parts of about
    that length, never shorter than the longest piece.  Their parts are stored
    before this function returns, and ``docs`` is read once for them and once
    for the other texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    schema = T.StructType([rows.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]
                          + [T.StructField("same", T.BooleanType())] * check)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in by_text_size(batches):
            texts = batch.column("text").to_pylist()
            ids = codec.encode([text or "" for text in texts], num_threads=1)
            columns = {"id": batch.column("id"), "ids": pa.array(
                [None if text is None else own for text, own in zip(texts, ids)], pa.list_(pa.int32()))}
            if check:
                back = codec.decode(ids, num_threads=1)
                columns["same"] = pa.array([own == (text or "") for text, own in zip(texts, back)], pa.bool_())
            yield pa.RecordBatch.from_pydict(columns)

    parts = stored(_parts(rows.where(giant), model, chunk_chars), "text-parts")
    return rows.where(~giant).mapInArrow(encode, schema).unionByName(_join_parts(parts, model, schema))


def _parts(rows: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """The normalised texts in parts, each with the characters around it that pieces over its cuts may reach."""
    schema = T.StructType([rows.schema["id"], *(T.StructField(n, T.LongType()) for n in ("row", "part", "left", "right")),
                           T.StructField("text", T.StringType()), T.StructField("digest", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, reach = sentencepiece.SentencePieceProcessor(model_proto=model), PieceScan(model).longest
        row, size = TaskContext.get().partitionId() << 32, max(chunk_chars, reach)
        for batch in by_text_size(batches, max_bytes=1):
            text = batch.column("text")[0].as_py()
            digest, text = xxhash.xxh3_128_digest(text), codec.normalize(text)
            cuts = [*range(0, max(len(text) - size, 0) + 1, size), len(text)]
            for part, (left, right) in enumerate(zip(cuts, cuts[1:])):
                start = max(left - reach, 0)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id"), "row": pa.array([row]), "part": pa.array([part]), "left": pa.array([left - start]),
                    "right": pa.array([right - start]), "text": pa.array([text[start:right + reach]]), "digest": pa.array([digest])})
            row += 1

    return rows.mapInArrow(cut, schema)


def _join_parts(parts: DataFrame, model: bytes, schema: T.StructType) -> DataFrame:
    """The ids of each cut text, from matrices of its parts and then the parts themselves."""
    n_groups = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = parts.repartition(n_groups, "row", "part")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = PieceScan(model)
        for batch in batches:
            found = [scan.matrix(*part) for part in zip(*(batch.column(n).to_pylist() for n in ("text", "left", "right")))]
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "part": batch.column("part"), "entries": pa.array([len(m) for m in found], pa.int32()),
                "matrix": pa.array([m.tobytes() for m in found], pa.binary())})

    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        states = best_states([np.frombuffer(m).reshape(n, -1) for n, m in zip(*(table.column(c).to_pylist() for c in ("entries", "matrix")))])
        return pa.table({"row": table.column("row"), "part": table.column("part"),
                         "entry": pa.array([0, *states[:-1]], pa.int32()), "leave": pa.array(states, pa.int32())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = PieceScan(model)
        for batch in batches:
            asked = zip(*(batch.column(n).to_pylist() for n in ("text", "left", "right", "entry", "leave")))
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "part": batch.column("part"),
                                              "ids": pa.array([scan.encode(*part) for part in asked], pa.list_(pa.int32()))})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for k in range(batch.num_rows):
                ids: list[int] = []
                for part in batch.column("parts")[k].as_py():
                    own = part["ids"]
                    # Neighbouring unknown characters share one id.
                    ids += own[1:] if ids and own and ids[-1] == own[0] == codec.unk_id() else own
                columns = {"id": batch.column("id").slice(k, 1), "ids": pa.array([ids], pa.list_(pa.int32()))}
                if "same" in schema.names:
                    columns["same"] = pa.array([xxhash.xxh3_128_digest(codec.decode(ids)) == batch.column("digest")[k].as_py()])
                yield pa.RecordBatch.from_pydict(columns)

    states = (spread.select("row", "part", "text", "left", "right").mapInArrow(score, "row long, part long, entries int, matrix binary")
              .groupBy("row").applyInArrow(choose, "row long, part long, entry int, leave int"))
    encoded = spread.join(states, ["row", "part"]).mapInArrow(encode, "row long, part long, ids array<int>")
    texts = encoded.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    return (parts.where("part = 0").select("row", "id", "digest").join(texts, "row").select("id", "digest", "parts")
            .mapInArrow(join, schema))


def decode_ids(encoded: DataFrame, model: bytes, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """One row per encoded document: ``id`` and ``text``; null ids give a null text."""
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    schema = T.StructType([rows.schema["id"], T.StructField("text", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part.column("ids").to_pylist()
                texts = codec.decode([own or [] for own in ids], num_threads=1)
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "text": pa.array(
                    [None if own is None else text for own, text in zip(ids, texts)], pa.string())})

    return rows.mapInArrow(decode, schema)
