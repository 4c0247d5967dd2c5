"""Turn raw documents into token ids for training a language model.

Each stage takes ``(spark, docs, data_dir)`` and returns what is left of
``docs``; the last one returns token ids.  A stage's result is written as
Parquet and read again before the next stage starts.

Rows are told apart by identifier and text together, so null or repeated
identifiers don't mix up documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import jobs
from leadlens.llm.decontaminate import find_benchmark_passages, is_contaminated
from leadlens.llm.host_rules import judge_documents
from leadlens.llm.line_dedup import drop_repeated_lines
from leadlens.llm.sentencepiece_codec import encode_texts
from leadlens.llm.simhash import group_near_duplicates
from leadlens.llm.store import release, stored
from leadlens.session import table_path


def _keyed(docs: DataFrame) -> DataFrame:
    """``key``, ``text``, ``source`` and the whole ``row`` of each document."""
    key = F.struct(F.col("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    return docs.select(key.alias("key"), "text", "source", F.struct("*").alias("row"))


def _without(keyed: DataFrame, judged: DataFrame, rejected: Column) -> DataFrame:
    """The documents whose key is not among the rejected ones."""
    gone = judged.where(rejected).select(F.col("id").alias("key"))
    return keyed.join(gone, "key", "left_anti").select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, full of symbols, or doubtful and from a bad host."""
    keyed = _keyed(docs)
    return _without(keyed, judge_documents(keyed, id_col="key"), ~F.col("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds too; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(_keyed(docs), id_col="key", carry_col="row")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(new.get(c, F.col("carry")[c]).alias(c) for c in docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of each group of near copies."""
    keyed = _keyed(docs)
    grouped = group_near_duplicates(keyed, id_col="key")
    first = grouped.where(F.col("id") == F.col("component")).select(F.col("id").alias("key"))
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark texts."""
    keyed = _keyed(docs)
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return _without(keyed, find_benchmark_passages(keyed, benchmark, id_col="key"), is_contaminated())


def tokenization(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, the token ids, their number and whether they decode to the text."""
    encoded = encode_texts(docs, jobs.piece_model(spark), check=True)
    return encoded.select(F.col("id").alias("doc_id"), "ids", F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_tokens"),
                          F.col("same").alias("decodes_to_text"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        done = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
        if number:
            release(spark, docs)
        docs = done
    return docs
