"""Quality rules for documents, judged together with the host they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.store import stored
from leadlens.llm.text import bind, strip, words

WINDOW = 3


def repeated_words(tokens: Column) -> Column:
    """How many words lie in three-word windows that occur more than once in the text."""
    windows = F.slice(
        F.transform(tokens, lambda w, i: F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2))),
        F.lit(1), F.greatest(F.size(tokens) - (WINDOW - 1), F.lit(0)))

    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(by_hash, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, k: (F.get(s, k + 1)["h"] == x["h"]) | (F.get(s, k - 1)["h"] == x["h"])),
            lambda x: x["i"])))
        return bind(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n))

    return bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source") -> DataFrame:
    """Per document: ``id``, ``host`` and the counts that the rules look at."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    full_lines = F.filter(F.split("text", "\n"), lambda line: strip(line) != "")
    measured = rows.select(
        "id", "host",
        bind(words(F.col("text")), lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        bind(full_lines, lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"))
    names = {"n_words": "w.n_words", "word_chars": "w.word_chars", "n_symbols": "n_symbols",
             "n_lines": "l.n_lines", "n_dup_lines": "l.n_dup_lines", "n_repeat_words": "w.n_repeat_words"}
    return measured.select("id", "host", *(F.col(c).cast("long").alias(name) for name, c in names.items()))


def host_failure_rates(judged: DataFrame, clean_share: float) -> DataFrame:
    """Failure rate per host, shrunk towards the rate that hosts have in general.

    The prior is a beta distribution with the mean and variance of the hosts'
    own rates (method of moments), so a host with few documents is judged
    mostly by what is usual and a large one by its own record.

    ``otherwise_clean`` is for judging one failed document of the host: without
    that document, the shrunk rate is at most ``clean_share`` of the usual one.
    """
    hosts = (judged.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("n"), F.sum((F.col("base_failed") | F.col("many_symbols")).cast("long")).alias("failed")))
    rate = F.col("failed") / F.col("n")
    prior = (hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"))
             .select("mean", F.when(F.col("var") > 0, F.greatest(
                 F.col("mean") * (1 - F.col("mean")) / F.col("var") - 1, F.lit(1.0)))
                 .otherwise(F.lit(1.0)).alias("strength")))

    def shrunk(failed: Column, n: Column) -> Column:
        return (failed + F.col("mean") * F.col("strength")) / (n + F.col("strength"))

    return hosts.join(F.broadcast(prior)).select(  # the prior is one row
        "host", shrunk(F.col("failed"), F.col("n")).alias("host_rate"),
        (shrunk(F.col("failed") - 1, F.col("n") - 1) <= clean_share * F.col("mean")).alias("otherwise_clean"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
                    max_host_rate: float = 0.5, max_symbol_percent: int = 10,
                    max_dup_line_percent: int = 30, clean_share: float = 0.25) -> DataFrame:
    """Quality measures and a verdict for every document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated three-word windows.  Such a
    document is not kept.  Nor is one with more symbols than
    ``max_symbol_percent`` of its words, unless its host is otherwise clean: a
    shrunk failure rate of at most ``clean_share`` of the usual one.  Both kinds
    of failure count in a host's rate.

    Repeated lines alone are no sign of a bad text.  They count against a
    document only where the host's rate exceeds ``max_host_rate``.

    A null or empty text has no words and fails; a document without host is
    judged by its own text alone.  Each row is judged for itself, so repeated
    rows get equal verdicts.  Measures are taken once and stored, then
    aggregated by host and joined back without the texts.
    """
    repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    symbols = 100 * F.col("n_symbols") > max_symbol_percent * F.col("n_words")
    judged = stored(text_measures(docs, id_col, text_col, host_col)
                    .withColumns({"base_failed": (F.col("n_words") < min_words) | repeats, "many_symbols": symbols}),
                    "text-measures")
    few_dup_lines = 100 * F.col("n_dup_lines") <= max_dup_line_percent * F.col("n_lines")
    trusted = F.coalesce(F.col("host_rate"), F.lit(0.0)) <= max_host_rate
    excused = F.coalesce(F.col("otherwise_clean"), F.lit(False))
    return (judged.join(host_failure_rates(judged, clean_share), "host", "left")
            .withColumn("kept", ~F.col("base_failed") & (~F.col("many_symbols") | excused) & (trusted | few_dup_lines))
            .drop("many_symbols", "otherwise_clean"))
