import random
import re

import pytest

from leadlens.llm.decontaminate import find_benchmark_passages
from tests.llm.corpus import ODD_TEXTS, by_id, documents


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        n = min(window, len(theirs))
        for pattern in {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else ():
            for at in range(len(own) - n + 1):
                if tuple(own[at:at + n]) == pattern:
                    hit |= set(range(at, at + n))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("max_block_bytes", [1 << 20, 200])
def test_matches_brute_force(spark, max_block_bytes):
    draw = random.Random(3)
    pick = lambda n: " ".join(draw.choice(["Ab", "ab", "c", "dé", "É", "7"]) for _ in range(n))
    items = [(i, pick(n)) for i, n in enumerate([1, 2, 3, 4, 5, 9, 12, 30])] + [(90, None), (91, "--"), (10, "rare; word"), (11, "rare word")]
    long = ODD_TEXTS[-1]
    items.append((12, " ".join(long.split()[500:540])))
    texts = ODD_TEXTS + [pick(draw.randint(1, 60)) for _ in range(40)] + ["a RARE\nword!", "rare", "x " + items[7][1] + " y"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(find_benchmark_passages(documents(spark, texts), benchmark, window=4, max_block_bytes=max_block_bytes))
    for i, text in enumerate(texts):
        if text != long:
            assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == brute(text, items, 4), text
    last = got[texts.index(long)]
    assert (last["n_hit"], last["items"], last["spans"]) == (40, ["12"], [500, 540])


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert by_id(find_benchmark_passages(documents(spark, ["a b"]), benchmark))[0]["n_hit"] == 0
    assert find_benchmark_passages(documents(spark, []), benchmark).count() == 0
