"""Near copies by shingle sets, against comparing all pairs.  All texts are made up."""

import itertools
import random
import re

import numpy as np

from leadlens.llm.hot_keys import join_counted, with_likely_partner
from leadlens.llm.minhash import group_similar_texts, overlapping_sets, shingles, signature
from tests.llm.corpus import ODD_TEXTS, documents


def simple_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(ids, texts, size, percent):
    sets = [simple_set(t, size) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    return {ids[i]: (len(sets[i]), min(ids[k] for k in range(len(texts)) if find(k) == find(i))) for i in range(len(texts))}


def changed(draw, words, number):
    words = list(words)
    for _ in range(number):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def families(draw):
    texts = []
    for size in (1, 2, 5, 60, 60, 200, 900):
        base = [f"w{draw.randrange(3000)}" for _ in range(size)]
        texts += [changed(draw, base, draw.randrange(size // 12 + 1)) for _ in range(18)]
    licence = " ".join(f"licence{i}" for i in range(40))
    texts += [licence + " " + " ".join(f"u{draw.randrange(10**6)}" for _ in range(draw.choice([5, 60]))) for _ in range(60)]
    return texts + ODD_TEXTS + ODD_TEXTS


def test_groups_equal_all_pairs(spark):
    texts = families(random.Random(7))
    docs = documents(spark, texts, first_id=100).repartition(6)
    for size, percent in ((3, 85), (5, 80)):
        found = {r["id"]: (r["n_shingles"], r["component"]) for r in group_similar_texts(docs, shingle_words=size, min_percent=percent).collect()}
        assert found == expected(range(100, 100 + len(texts)), texts, size, percent)


def test_rows_without_identifier_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "one two three four"), (3, "one two three four"), (None, "alone"), (None, None), (4, "")],
                                 "doc_id long, text string")
    found = sorted(map(tuple, group_similar_texts(docs).collect()), key=str)
    assert found == sorted([(3, 1, 3), (None, 1, 3), (None, 1, None), (None, 0, None), (4, 0, 4)], key=str)
    assert group_similar_texts(docs.where("false")).count() == 0


def test_overlap_is_exact_at_the_limit():
    sets = [np.arange(n, dtype=np.uint64).tobytes() for n in (85, 100, 84)]
    assert set(overlapping_sets(sets, 85)) == {(0, 1), (0, 2)}
    assert set(overlapping_sets(sets[1:], 85)) == set()


def test_signatures_agree_as_often_as_sets_overlap():
    words = [f"w{i}" for i in range(3000)]
    a, b = (signature(shingles(" ".join(w).encode(), 1)) for w in (words[:2800], words[200:]))
    assert abs((a == b).mean() - 2600 / 3000) < 0.15


def test_join_of_counted_keys(spark):
    rows = spark.createDataFrame([(k % 7 if k % 2 else 0, k) for k in range(2000)] + [(None, -1)], "key long, row long")
    partners = rows.groupBy("key").count().withColumn("name", rows["key"] * 10)
    found = join_counted(rows, partners, "key", share=5)
    assert sorted(map(tuple, found.collect())) == sorted((k % 7 if k % 2 else 0, k, (k % 7 if k % 2 else 0) * 10) for k in range(2000))


def test_rows_with_a_partner_pass_the_filter(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "key")
    partners = rows.where("key % 50 = 7")
    kept = {r["key"] for r in with_likely_partner(rows, partners, "key", chunks=4).collect()}
    assert {r["key"] for r in partners.collect()} <= kept and len(kept) < 1000
    assert with_likely_partner(rows, partners.where("false"), "key").count() == 0
