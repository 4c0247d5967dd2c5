"""Remove lines that several documents share, keeping the first holder's copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.text import ascii_lower, bind, strip, text_key


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10, min_docs: int = 2, carry_col: str | None = None) -> DataFrame:
    """One row per document: ``id``, ``text`` without repeated lines, ``n_lines``, ``n_dropped``.

    Lines are compared without surrounding white space and with A-Z in lower
    case.  A line of at least ``min_chars`` characters that occurs in
    ``min_docs`` or more documents stays only in the smallest identifier that
    holds it (there, every copy stays).  Other lines, short and blank ones too,
    stay as they are.

    A null text counts as one empty line.  Rows that share an identifier count
    as one document; a row without identifier keeps all its lines and does not
    count.  ``carry_col`` names a column to hand through as ``carry``; others are
    not read.

    Lines travel as 128-bit hashes: only their positions return to the texts,
    which are shuffled once.  Counting is aggregated before the shuffle, so a
    line found everywhere costs one row per task and document, not one per copy.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    carried = rows if carry_col is None else docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(carry_col).alias("carry"))
    lines = (rows.where(F.col("id").isNotNull())
             .select("id", text_key(F.col("text")).alias("text_key"),
                     F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .withColumn("line", strip(F.col("line")))
             .where(F.length("line") >= min_chars)
             .withColumn("line", ascii_lower(F.col("line")))
             .select("id", "text_key", "pos", F.xxhash64("line").alias("h1"),
                     F.xxhash64(F.lit(1), "line").alias("h2")))
    repeated = (lines.groupBy("h1", "h2")
                .agg(F.count_distinct("id").alias("n_docs"), F.min("id").alias("keeper"))
                .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    dropped = (lines.join(repeated, ["h1", "h2"]).where(F.col("id") != F.col("keeper"))
               .groupBy("id", "text_key").agg(F.collect_set("pos").alias("dropped")))
    joined = (carried.withColumn("text_key", text_key(F.col("text")))
              .join(dropped, ["id", "text_key"], "left")
              .withColumn("lines", F.split("text", "\n")))
    kept = bind(F.col("lines"), lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")),
                    lambda i: F.get(lines, i)), "\n"))
    return joined.select(
        "id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), *(["carry"] if carry_col else []))
