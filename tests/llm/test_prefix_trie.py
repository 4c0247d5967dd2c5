"""The trie of conversation openings, against one built from all prefixes.

The conversations are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

from leadlens.llm.prefix_trie import ZFastTrie, conversation_trie, two_fattest

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def nodes_of(conversations):
    """Rows of the trie by going through every prefix of ``{id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for key, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    found = []
    for node, keys in members.items():
        below = [m for m in members if m[:len(node)] == node]
        inner = {m[:-1] for m in members if m}
        ends = ",".join(str(k) for k in keys if len(conversations[k]) == len(node))
        found.append((keys[0], len(node), members[node[:-1]][0] if node else None, len(keys),
                      sum(len(m) == len(node) + 1 for m in below), sum(m not in inner for m in below),
                      sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def made_up(seed, number):
    draw = random.Random(seed)
    pool = [(r, t) for r in ("user", "assistant") for t in ("Hi", "Ça va?", "")]
    return {k: [draw.choice(pool[:draw.choice([1, 2, 6])]) for _ in range(draw.choice([0, 1, 3, 5, 5, 40]))] for k in range(number)}


def trie_of(spark, conversations, parts=4):
    rows = [(k, t, *turn, None) for k, turns in conversations.items() for t, turn in enumerate(turns)]
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    return conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(parts), ids=ids)


def test_trie_equals_all_prefixes(spark):
    for seed, number in ((1, 1), (2, 30), (3, 200)):
        conversations = made_up(seed, number)
        assert sorted(map(tuple, trie_of(spark, conversations).collect()), key=str) == nodes_of(conversations)


def test_one_common_conversation(spark):
    common = [("user", "Hello"), ("assistant", "Hi")]
    conversations = {k: common + ([("user", str(k))] if k % 3 else []) for k in range(300)}
    assert sorted(map(tuple, trie_of(spark, conversations).collect()), key=str) == nodes_of(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 0, "user", "A", "x"), (2, 0, "", "", None), (None, 0, "user", "A", "x")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, conversation_trie(turns).collect()), key=str)
    assert found == nodes_of({1: [("", ""), ("user", "A")], 2: [("", "")]})
    assert conversation_trie(turns.where("false")).count() == 0


def test_two_fattest_is_the_most_even_number_in_reach():
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


def test_exit_node_lies_where_a_string_leaves_the_trie():
    draw, trie, held = random.Random(4), ZFastTrie(), []
    path = lambda symbols: b"".join(hashlib.md5(bytes(symbols[:i + 1])).digest() for i in range(len(symbols)))
    for _ in range(300):
        symbols = [draw.randrange(2) for _ in range(draw.randrange(1, 20))]
        shared = max((next((i for i, (a, b) in enumerate(zip(symbols, h)) if a != b), min(len(symbols), len(h))) for h in held), default=0)
        node = trie.exit_node(path(symbols))
        assert node.above < shared <= node.depth or node.depth == shared or (shared == node.above and node is trie.root)
        if symbols not in held:
            held.append(symbols)
            trie.insert(path(symbols), [1] * len(symbols), 1, 0, None)
