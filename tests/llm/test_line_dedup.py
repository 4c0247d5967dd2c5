import re
from collections import defaultdict

from leadlens.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import ODD_TEXTS, by_id, documents

BLANK = " \t\n\x0b\f\r"


def line_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANK))


def expected(texts):
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[line_key(line)].add(i)
    out = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 10 or len(holders[line_key(x)]) < 2 or min(holders[line_key(x)]) == i]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_matches_plain_python(spark):
    texts = ODD_TEXTS + [
        "Shared line of text\nown line number one\nshort\n  SHARED LINE OF TEXT\t",
        "shared line of text\nshort\n\nown line number two",
        "SHARED line of text", "Élan vital partagé", "élan vital partagé", "élan VITAL partagé",
        "own line twice ok\nown line twice ok", "x\r\nshared line of text\r\n", ODD_TEXTS[-1]]
    got = by_id(drop_repeated_lines(documents(spark, texts)))
    assert [(got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) for i in range(len(texts))] == expected(texts)


def test_repeated_rows_count_as_one_document_and_null_ids_keep_their_lines(spark):
    rows = [(1, "a repeated row text"), (1, "a repeated row text"), (None, "held by a nameless row"), (2, "held by a nameless row")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["text"] for r in got.collect()) == sorted(t for _, t in rows)


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0
