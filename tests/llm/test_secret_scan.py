"""The credentials in these texts are made up for the tests."""

import re
import time

from leadlens.llm.secret_scan import KINDS, find_secrets
from tests.llm.corpus import ODD_TEXTS, by_id, documents

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, kind, end in sorted(found)]


def spans(row, name):
    return [(s["kind"], s["start"], s["end"]) for s in row[name]]


def test_base_spans_match_plain_python(spark):
    hexes = "0123456789abcdef" * 2
    texts = ODD_TEXTS + [
        'PassWord: "hunter2hunter2" and token=abc', "password: token = abcdefgh", "token=token=abcdefgh secret:x",
        f"😀 api_key = '{hexes}' AKIA{'Q' * 16} AKIAshort AKIAAKIA{'7' * 14}", f"{hexes}\napikey={hexes}",
        "secret='' passwd==abcdefg", f"x{hexes}g{hexes[:23]}", "password=abcdef" * 3]
    got = by_id(find_secrets(documents(spark, texts)))
    for i, text in enumerate(texts):
        assert spans(got[i], "base") == base_spans(text), text


def test_very_many_matches_in_one_text(spark):
    text = " ".join(f"https://db.example.org/{i} token=abcdef{i}" for i in range(1500))
    got = by_id(find_secrets(documents(spark, [text])))[0]
    links = [(KINDS.index("endpoint"), m.start(), m.end()) for m in re.finditer(r"https://\S+", text)]
    assert spans(got, "base") == base_spans(text)
    assert spans(got, "spans") == sorted(base_spans(text) + links, key=lambda s: s[1])


def test_weak_parts_need_a_partner_in_scope(spark):
    key, far = "Zm9vYmFy" * 5, "lorem ipsum " * 40
    access = "AKIA" + "B" * 16
    texts = [f"see {key} here", f"{access} then {key}", f"{access} {far} {key}", "https://db.example.org/x",
             f"https://db.example.org/x password=abcdefgh {far} https://far.example.org", "client_id=alice and more",
             f"client_id=alice {key}"]
    got = by_id(find_secrets(documents(spark, texts)))
    kinds = [[KINDS[k] for k, *_ in spans(got[i], "spans")] for i in range(len(texts))]
    assert kinds == [[], ["access", "key"], ["access"], [], ["endpoint", "assign"], [], ["login", "key"]]
    for row in got.values():
        assert set(spans(row, "base")) <= set(spans(row, "spans"))


def test_scope_is_measured_between_the_edges_of_parts(spark):
    key = "Zm9vYmFy" * 5
    cases = [(size, offset, gap, swap) for size in (20, 150, 450) for offset in (0, 10, 190) for gap in (1, 195, 200, 201)
             for swap in (False, True)]
    texts = []
    for size, offset, gap, swap in cases:
        parts = ["AKIA" + "B" * (size - 4), key]
        texts.append(" " * offset + (" " * gap).join(parts[::-1] if swap else parts))
    got = by_id(find_secrets(documents(spark, texts)))
    for i, (_, _, gap, _) in enumerate(cases):
        assert (KINDS.index("key") in [k for k, *_ in spans(got[i], "spans")]) == (gap <= 200), cases[i]


def test_plain_keys_beside_equals_signs(spark):
    access, key = "AKIA" + "B" * 16, "Zm9v/mFy" * 5
    found = [f"aws_secret_access_key={key}", f"aws_secret_access_key = {key}", f"AccountKey={key}==", f"{key}="]
    texts = [f"{access}\n{text}\n" for text in [*found, f"{key}===", f"{'N' * 40}=on"]]
    got = by_id(find_secrets(documents(spark, texts)))
    keys = [[texts[i][start:end] for kind, start, end in spans(got[i], "spans") if KINDS[kind] == "key"] for i in range(len(texts))]
    assert keys == [[key], [key], [key + "=="], [key + "="], [], []]


def test_connection_strings_with_their_own_password(spark):
    texts = ["mysql://app:x@db/?password=abcdefgh", "use postgres://db.example.org/?token=abcdefgh now", "postgres://db.example.org/",
             "see https://example.org/" + "p-" * 700 + "?secret=abcdefgh&" + "q=1&" * 300]
    got = by_id(find_secrets(documents(spark, texts)))
    assert [[KINDS[k] for k, *_ in spans(got[i], "spans")] for i in range(4)] == [["endpoint", "assign"], ["endpoint", "assign"], [], ["endpoint", "assign"]]


def test_a_million_letters_take_seconds(spark):
    docs = documents(spark, ["z" * 1_000_000, "sql" * 300_000, "mysqlx" * 100_000 + "mysql://db password=abcdefgh"])
    find_secrets(docs.where("doc_id < 0")).count()
    start = time.monotonic()
    got = by_id(find_secrets(docs))
    assert time.monotonic() - start < 30
    assert [len(spans(got[i], "spans")) for i in range(3)] == [0, 0, 3]


def test_repeated_rows_and_empty_table(spark):
    text = "client_id=alice password=abcdefgh"
    got = find_secrets(spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")).collect()
    assert len(got) == 3 and all(len(r["spans"]) == 2 for r in got)
    assert find_secrets(documents(spark, [])).count() == 0
