"""Text-corpus jobs of ``(spark, data_dir)`` over the ``documents``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm import (decontaminate, host_rules, language_id, line_dedup, minhash, ngram_model, secret_scan,
                          sentencepiece_codec, simhash, substring_dedup, warc)
from leadlens.session import table_path, work_path

MODEL_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(key: Column, folds: int) -> Column:
    """A repeatable fold number from the text form of a key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark texts, and which ones."""
    found = decontaminate.find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated().alias("contaminated"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document after lines that other documents hold too are removed, as a digest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether its text and host pass."""
    judged = host_rules.judge_documents(_table(spark, data_dir, "documents"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "host_rate")


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, by kind and position."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select(F.col("id").alias("doc_id"), *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(secret_scan.span_text(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("spans")).alias("spans"))


def piece_model(spark: SparkSession, path: str | None = None) -> bytes:
    """The SentencePiece model at ``path``, by default that in the folder TOKENIZER_DIR names."""
    return sentencepiece_codec.read_model(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def piece_encoding(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to its text."""
    encoded = sentencepiece_codec.encode_texts(_table(spark, data_dir, "documents"), piece_model(spark, model_path), check=True)
    return encoded.select(F.col("id").alias("doc_id"), F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_tokens"),
                          F.col("same").alias("decodes_to_text"), "ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_language(docs, model).select(
        F.col("id").alias("doc_id"), (fold(F.col("id"), 4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and list its records."""
    path = work_path(spark, "llm", f"archive-{uuid.uuid4().hex}")
    pages = _table(spark, data_dir, "pages")
    warc.write_archive(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_archive(spark, path, with_data=False).where("last").select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies it belongs to."""
    grouped = simhash.group_near_duplicates(_table(spark, data_dir, "documents"))
    return grouped.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document after long passages that occur more than once are removed, as a digest."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document under a model of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    scored = ngram_model.score_texts(docs, fold(F.col("doc_id"), 5) != 1)
    return scored.select(F.col("id").alias("doc_id"), (fold(F.col("id"), 5) == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles; the first of each group is kept."""
    grouped = minhash.group_similar_texts(_table(spark, data_dir, "documents"), shingle_words=3, min_percent=85)
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                          F.col("id").eqNullSafe(F.col("component")).alias("kept"))
