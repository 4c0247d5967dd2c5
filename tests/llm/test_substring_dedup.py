import random
import re
from collections import Counter

import numpy as np
import pytest

from leadlens.llm.substring_dedup import drop_repeated_passages
from leadlens.llm.word_windows import WordWindows, local_minima
from tests.llm.corpus import ODD_TEXTS, by_id, documents


def expected(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + d for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for d in range(window)}
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


@pytest.mark.parametrize("window", [1, 2, 5, 8, 35])
def test_matches_plain_python(spark, window):
    draw = random.Random(window)
    pick = lambda n: [draw.choice("abcdefghijklmnopqrstuvwxyz") + draw.choice("é1234") for _ in range(n)]
    passage = pick(50)
    texts = ODD_TEXTS + [" ".join(pick(draw.randint(1, 200))) for _ in range(30)]
    for n in (34, 35, 36, 50):
        texts += [" ".join(pick(20) + passage[:n] + pick(20)), "\t".join(pick(5) + passage[-n:])]
    texts += ["spam " * 100, "spam " * 35, "spam " * 34, " ".join(passage * 2), ODD_TEXTS[-1] + " tail", "ab c", "a bc"]
    got = by_id(drop_repeated_passages(documents(spark, texts).repartition(5), window=window))
    for i, want in enumerate(expected(texts, window)):
        assert (got[i]["text"], got[i]["n_words"], got[i]["n_removed"]) == want, (i, texts[i] and texts[i][:80])


def test_window_hashes_depend_on_words_only():
    words = WordWindows([b"one two  three", None, b"x one\ttwo three", b"onetwo three", b"three two one"])
    whole = words.hashes(np.array([0, 4]), 3)
    assert whole[0] == whole[1]
    pairs = words.hashes(np.array([0, 1, 7, 9, 10]), 2)
    assert len(set(pairs.tolist())) == 5


def test_local_minima():
    values = np.array(random.Random(1).choices(range(50), k=300), np.uint64)
    for span in (1, 2, 7, 27):
        wanted = {i for s in range(-span + 1, 300) for i in range(max(s, 0), min(s + span, 300))
                  if values[i] == min(values[max(s, 0):s + span])}
        assert set(np.flatnonzero(local_minima(values, span)).tolist()) == wanted


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(40)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, "own words"), (None, None)], "doc_id long, text string")
    assert sorted(r["text"] for r in drop_repeated_passages(rows).collect()) == ["", "", "", "own words"]
    assert drop_repeated_passages(documents(spark, [])).count() == 0
