import random

from leadlens.llm.language_id import fit_language_model, identify_language
from tests.llm.corpus import ODD_TEXTS, by_id, documents

SYLLABLES = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["да", "не", "по", "ло"]}


def made_up(draw, language, n):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=3)) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    draw = random.Random(5)
    rows = [(made_up(draw, language, draw.randint(5, 80)), language) for language in SYLLABLES for _ in range(60)]
    rows += [(None, "aa"), ("text without label", None), ("", "bb")]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == sorted(SYLLABLES)
    assert (model.weights == 0).mean() > 0.9  # the penalty keeps the model sparse
    truth = [language for language in SYLLABLES for _ in range(30)]
    texts = [made_up(draw, language, draw.randint(3, 50)) for language in truth]
    got = by_id(identify_language(documents(spark, texts + ODD_TEXTS + ["123 !?"]), model))
    assert sum(got[i]["lang"] == language for i, language in enumerate(truth)) >= 0.95 * len(truth)
    assert all(0 <= row["score"] <= 1 for row in got.values())
    unknown = [i for i, text in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in text or "")]
    assert {got[len(texts) + i]["lang"] for i in unknown} == {"und"} == {got[len(texts) + len(ODD_TEXTS)]["lang"]}


def test_model_does_not_depend_on_partitioning(spark):
    draw = random.Random(6)
    rows = [(made_up(draw, language, 20), language) for language in SYLLABLES for _ in range(80)]
    labelled = spark.createDataFrame(rows + rows[:50] * 3, "text string, lang string")
    one, four = (fit_language_model(labelled.repartition(n), max_samples=150) for n in (1, 4))
    assert (one.weights == four.weights).all() and (one.bias == four.bias).all() and one.temperature == four.temperature


def test_no_labels_and_empty_table(spark):
    assert fit_language_model(documents(spark, ["a"])) is None
    assert by_id(identify_language(documents(spark, ["a"]), None))[0]["lang"] == "und"
    assert identify_language(documents(spark, []), None).count() == 0
