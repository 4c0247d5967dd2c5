import itertools
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from leadlens.llm.components import _star, connected_components
from leadlens.llm.simhash import covering_masks, group_near_duplicates, link_fingerprints
from tests.llm.corpus import ODD_TEXTS, by_id, documents


def simple_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups(values, ids, radius):
    """Component of each value by comparing all pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= radius:
            root[find(i)] = find(j)
    return [min(ids[k] for k in range(len(values)) if find(k) == find(i)) for i in range(len(values))]


def test_every_near_pair_agrees_under_some_mask():
    draw = random.Random(1)
    for radius in (1, 2, 4):
        masks = covering_masks(radius)
        for _ in range(3000):
            difference = sum(1 << i for i in draw.sample(range(64), draw.randint(0, radius)))
            assert any(mask & difference == 0 for mask in masks)


def test_groups_match_all_pairs(spark):
    draw = random.Random(2)
    base = [draw.choice(["red", "Green", "blue", "é"]) + str(i) for i in range(300)]
    texts = ODD_TEXTS + [" ".join(base)] * 3
    for _ in range(30):
        changed = list(base)
        for i in draw.sample(range(300), draw.randint(1, 12)):
            changed[i] = f"new{draw.random()}"
        texts.append(" ".join(changed))
    got = by_id(group_near_duplicates(documents(spark, texts, first_id=5)))
    prints = [simple_fingerprint(t) for t in texts]
    assert [got[5 + i]["fingerprint"] % 2 ** 64 for i in range(len(texts))] == prints
    assert [got[5 + i]["component"] for i in range(len(texts))] == groups(prints, range(5, 5 + len(texts)), 4)


def test_large_buckets_are_compared_in_blocks(spark):
    draw = random.Random(3)
    values = {0}
    while len(values) < 400:
        values.add(draw.choice(sorted(values)) ^ sum(1 << i for i in draw.sample(range(64), 4)))
    values |= {draw.getrandbits(63) for _ in range(200)}
    values = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r["node"]: r["root"] for r in connected_components(link_fingerprints(nodes, 4, block=16)).collect()}
    assert [roots.get(v, v) for v in values] == groups([v % 2 ** 64 for v in values], values, 4)


def test_long_chain_and_no_edges(spark):
    chain = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(501)}
    assert connected_components(chain.where("a < 0")).count() == 0


def test_empty_table_and_null_ids(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    assert [r["component"] for r in group_near_duplicates(rows).collect()] == [4, 4, 4]


def test_links_are_joined_without_a_broadcast(spark):
    docs = documents(spark, [f"word{i // 2} and some more words" for i in range(60)])
    edges = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    for found in (group_near_duplicates(docs), _star(edges, larger=True), _star(edges, larger=False)):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
