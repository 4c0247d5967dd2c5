import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.llm import ngram_model
from leadlens.llm.elias_fano import EliasFano
from leadlens.llm.ngram_model import score_texts
from leadlens.llm.store import stored
from tests.llm.corpus import ODD_TEXTS, by_id, documents


@pytest.mark.parametrize("top", [5, 1000, 2 ** 40, 2 ** 64 - 1])
def test_elias_fano_finds_what_it_holds(top):
    draw = random.Random(top)
    values = np.array(sorted(draw.randint(0, top) for _ in range(700)), np.uint64)
    packed = EliasFano(values)
    assert (packed[np.arange(700)] == values).all()
    keys = np.concatenate((values, np.array([draw.randint(0, top) for _ in range(700)] + [0, top], np.uint64)))
    assert (packed.successor(keys) == np.searchsorted(values, keys)).all()
    held = set(values.tolist())
    assert [i >= 0 for i in packed.find(keys)] == [k in held for k in keys.tolist()]
    assert EliasFano(values[:0]).find(keys[:3]).tolist() == [-1] * 3


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["<end>"]


def grams(text, size):
    """Each token with the ``size`` - 1 before it."""
    padded = ["<start>"] * (size - 1) + text
    return list(zip(*(padded[k:] for k in range(size))))


def expected(texts, learn, order, discount=0.75, weight=0.1):
    train = [tokens(t) for t, use in zip(texts, learn) if use]
    words = Counter(w for t in train for w in t)
    seen = Counter(g for t in train for size in range(2, order + 1) for g in grams(t, size))
    after, kinds = Counter(), Counter()
    for gram, n in seen.items():
        after[gram[:-1]] += n
        kinds[gram[:-1]] += 1
    total = sum(words.values())
    single = lambda w: (words[w] + 0.5) / (total + 0.5 * (len(words) + 1))

    def chance(gram):
        if len(gram) == 1:
            return single(*gram)
        context = gram[:-1]
        if not after[context]:
            return chance(gram[1:])
        return max(seen[gram] - discount, 0) / after[context] + discount * kinds[context] / after[context] * chance(gram[1:])

    for text in texts:
        own = tokens(text)
        yield (len(own), sum(words[w] > 0 for w in own), total, sum(math.log10(single(w)) for w in own),
               sum(math.log10((1 - weight) * chance(g) + weight * single(g[-1])) for g in grams(own, order)))


@pytest.mark.parametrize("learned, order", [(5, 2), (0, 2), (5, 3), (5, 4), (0, 3)])
def test_scores_match_plain_python(spark, learned, order):
    draw = random.Random(4)
    pick = lambda n: " ".join(draw.choice(["The", "the", "cat", "sat", "élan", "Élan", "on", "mat"]) + draw.choice(["", "s"]) for _ in range(n))
    texts = ODD_TEXTS + [pick(draw.randint(1, 60)) for _ in range(60)] + ["never seen words", ODD_TEXTS[-1]]
    learn = [i % 5 < learned - 1 for i in range(len(texts))]
    docs = documents(spark, texts).repartition(4, "doc_id").sortWithinPartitions("doc_id")
    got = by_id(score_texts(docs, F.col("doc_id") % 5 < learned - 1, order=order))
    for i, want in enumerate(expected(texts, learn, order)):
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == want[:3]
        assert row["base_score"] == pytest.approx(want[3], rel=1e-9)
        assert row["score"] == pytest.approx(want[4], abs=want[0] / 512 * (order - 1))  # half a step of a code per token and context


def test_longer_contexts_help_on_unseen_texts(spark):
    """Sentences whose third word depends on the two before it, not on one alone."""
    draw = random.Random(6)
    sentence = lambda a, b: f"{'xy'[a]} {'pq'[b]} {'uv'[a ^ b]}"
    texts = [" ".join(sentence(draw.randint(0, 1), draw.randint(0, 1)) for _ in range(20)) for _ in range(40)]
    total = lambda order: score_texts(documents(spark, texts), F.col("doc_id") % 4 != 1, order=order).where(
        "id % 4 = 1").agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    assert total(3) > total(2) + 0.05


def test_no_text_is_lost_when_the_table_is_cut_anew(spark, scratch, monkeypatch):
    """Spark cuts files by the number of cores, which may change while the scores are computed."""
    documents(spark, [f"some words {i}" for i in range(40)]).repartition(4, "doc_id").write.parquet(f"{scratch}/docs")
    cut = "spark.sql.files.maxPartitionBytes"

    def stored_before_a_new_cut(df, label):
        table = stored(df, label)
        spark.conf.set(cut, "1000")
        return table

    monkeypatch.setattr(ngram_model, "stored", stored_before_a_new_cut)
    try:
        got = score_texts(spark.read.parquet(f"{scratch}/docs"), F.lit(True)).collect()
    finally:
        spark.conf.unset(cut)
    assert sorted(row["id"] for row in got) == list(range(40))


def test_empty_table(spark):
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
