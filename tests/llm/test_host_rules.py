import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadlens.llm.host_rules import judge_documents
from tests.llm.corpus import ODD_TEXTS, by_id, documents

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    covered = {i + d for i, w in enumerate(windows) if seen[w] > 1 for d in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(spark):
    texts = ODD_TEXTS + ["a b c a b c a", "x x x x x", "one two three\none two three\n\n # * $ % & | < >",
                         "a b a b a b", "lead a b c mid a b c d a b c", ("spam " * 5000).strip(), "é é é é"]
    got = by_id(judge_documents(documents(spark, texts)))
    for i, text in enumerate(texts):
        row = got[i]
        n_words, _, _, _, repeats = found = measures(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == found, text
        assert row["base_failed"] == (n_words < 50 or 100 * repeats > 50 * n_words)


def test_bad_hosts_lose_doubtful_documents_only(spark):
    clean = " ".join(f"clean{i}" for i in range(60))
    doubtful = clean + " #" * 20
    rows = ([(i, "too short", "bad") for i in range(40)] + [(100, clean, "bad"), (101, doubtful, "bad")]
            + [(200 + i, clean, f"good{i % 9}") for i in range(36)] + [(300, doubtful, "good1"), (301, clean, None)]
            + [(302, "too short", "good2"), (303, clean, "single"), (304, "too short", "other")])
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = by_id(judge_documents(docs))
    assert got[100]["kept"] and not got[101]["kept"]
    assert got[300]["kept"] and got[301]["kept"] and got[303]["kept"] and not got[302]["kept"]
    assert got[0]["host_rate"] > 0.5 > got[200]["host_rate"]
    # One failed document doesn't condemn a host: its rate shrinks towards the usual one.
    assert 0 < got[304]["host_rate"] < 1


def test_symbols_count_at_ordinary_hosts(spark):
    clean = " ".join(f"clean{i}" for i in range(60))
    symbols, repeated = clean + " #" * 20, f"{clean}\nnote\nnote"
    # Of ten texts, every host has a short one, one full of symbols and one with a repeated line.
    texts = ["too short", symbols, repeated] + [clean] * 7
    rows = [(10 * host + i, text, f"host{host}") for host in range(6) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(100, symbols, None)], "doc_id long, text string, source string")
    got = by_id(judge_documents(docs))
    assert {i for i, row in got.items() if not row["kept"]} == {10 * host + i for host in range(6) for i in (0, 1)} | {100}
    assert not got[1]["base_failed"] and got[1]["host_rate"] == pytest.approx(0.2)


def test_all_hosts_alike_and_empty_table(spark):
    docs = documents(spark, ["word " * 3] * 3).withColumn("source", F.col("doc_id").cast("string"))
    assert {r["kept"] for r in judge_documents(docs).collect()} == {False}
    assert judge_documents(documents(spark, [])).count() == 0
