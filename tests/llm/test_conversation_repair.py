"""Conversations repaired by the cheapest edits, against a search through all edits.

The conversations are made up for the tests.
"""

import hashlib
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from leadlens.llm.conversation_repair import EditCosts, EditSearch, repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def cheapest(turns, costs=EditCosts(), insertions=2):
    """``(cost, audit)`` by trying all edits, with a few insertions at most; ``turns`` are (initial, fault) pairs."""

    @cache
    def options(i, last, left):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        steps = [(costs.insert, "I", i, left - 1, r) for r in "ua"] if left else []
        if i < len(turns):
            initial, fault = turns[i]
            steps.append((costs.delete, "D", i + 1, left, None))
            if fault not in (1, 2):
                extra = costs.truncated if fault == 3 else 0
                steps += [(extra, "K", i + 1, left, initial)] + [(costs.rerole + extra, "R", i + 1, left, r) for r in "ua"]
        for cost, letter, j, now, role in steps:
            if role is None or last + role in ("s", "u", "su", "ua", "au"):
                found += [(cost + c, letter + a) for c, a in options(j, last if role is None else role, now)]
        return [min(found)] if found else []

    return options(0, "", insertions)[0]


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(rerole=4, delete=3, insert=1, truncated=1)])
def test_search_finds_the_first_of_the_cheapest_edits(costs):
    draw = random.Random(5)
    for _ in range(400):
        turns = tuple((draw.choice("uuaas "), draw.choice([0, 0, 0, 0, 1, 2, 3])) for _ in range(draw.randrange(7)))
        search = EditSearch(costs, width=draw.choice([4, 64]))
        edits = "".join([search.add(*turn) for turn in turns])
        cost, rest = search.finish()
        assert (cost, edits + rest) == cheapest(turns, costs, insertions=len(turns) + 2)


def test_long_conversation_keeps_its_integers_short():
    search = EditSearch(EditCosts())
    edits = "".join([search.add("ua"[i % 2], 0) for i in range(100_000)])
    assert search.width <= 128 and edits + search.finish()[1] == "K" * 100_000


def test_summary_and_turns(spark):
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 3, "assistant", "Hi!", "x"),
            (1, 3, "assistant", "Hi!", "x"), (1, 5, "assistant", " \t", "x"),
            (2, None, "user", "One.", "x"), (2, 4, "user", "Two.", "x"), (3, 0, None, None, None), (4, 2, "user", "and then", "x")]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r["id"]: tuple(r)[1:] for r in summarize_repairs(turns).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (2, 1, 1, 0, 2, 4, "KKKDD", digest("system:Be kind.", "user:Hello?", "assistant:Hi!")),
        2: (0, 0, 0, 0, 1, 1, "KR", digest("user:One.", "assistant:Two.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest()),
        4: (0, 0, 0, 1, 0, 2, "D", digest())}
    edited = repair_conversations(turns).where("id = 2").orderBy("place").collect()
    assert [tuple(r) for r in edited] == [(2, 0, "K", "user", "One."), (2, 1, "R", "assistant", "Two.")]
    assert summarize_repairs(turns.where("false")).count() == 0


def test_summary_equals_its_turns(spark):
    draw = random.Random(8)
    rows = [(c, t, draw.choice(["user", "assistant", "system", None]), draw.choice(["Yes.", "No", "", "So?", None]), None)
            for c in range(60) for t in range(draw.choice([1, 4, 9, 150]))]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    whole = {}
    for r in repair_conversations(turns).orderBy("id", "place").collect():
        whole.setdefault(r["id"], []).append(r)
    for s in summarize_repairs(turns).collect():
        edits = whole[s["id"]]
        kept = [r for r in edits if r["edit"] != "D"]
        assert s["audit"] == "".join(r["edit"] for r in edits)
        assert re.fullmatch("(s?(ua)+)?", "".join(r["role"][0] for r in kept))
        assert s["text_sha256"] == hashlib.sha256("\n".join(f"{r['role']}:{r['text']}" for r in kept).encode()).hexdigest()
