"""Small document tables for the tests.  All texts are made up."""

from pyspark.sql import Row

LONG = " ".join(f"word{i % 977}x{i}" for i in range(30_000))
ODD_TEXTS = [None, "", " ", "\n\n", "a", "Ünïcödé tëxt ßtraße", "\t\r\x0b\x0c ", "😀 emoji 😀", LONG]


def documents(spark, texts, first_id=0):
    """Documents with columns whose names clash with those that operators use themselves."""
    rows = [Row(doc_id=first_id + i, text=t, lang=None, source="src", n_chars=None, id="x", host=1, kept=None, n_words="?")
            for i, t in enumerate(texts)]
    schema = ("doc_id long, text string, lang string, source string, n_chars long, id string, host int, "
              "kept boolean, n_words string")
    return spark.createDataFrame(rows, schema)


def by_id(df, key="id"):
    return {row[key]: row for row in df.collect()}
