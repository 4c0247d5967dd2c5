"""Typing the text delivery, CSV exports and table sinks."""

import datetime as dt

from pyspark.sql import functions as F

from leadlens.schema import VISITS_COLUMNS
from leadlens.sources import text_delivery


def test_text_typing_by_name_with_bad_values(spark):
    # Made-up delivery rows: reordered columns, an extra column, quoting and junk values.
    rows = [("7", "1", '"4.0"', "NA", " 12 ", "keep", '"Germany"', "2024-01-02 03:04:05"),
            ("8", "True", "4.5", "NaN", "x", "note, with comma", "", "2024-02-30 00:00:00"),
            ("9", "false", "", "0.5", "1e3", None, "NA", None)]
    df = spark.createDataFrame(rows, "visit_id string, conversion string, feedback_rating string, "
                                     "ai_success_rate string, session_duration string, import_note string, "
                                     "country string, timestamp string")
    df = df.withColumn("visit_id", F.col("visit_id").cast("long"))
    out = {r.visit_id: r for r in text_delivery.type_text_columns(df).collect()}
    a, b, c = out[7], out[8], out[9]
    assert (a.conversion, a.feedback_rating, a.ai_success_rate, a.session_duration) == (True, 4, None, 12)
    assert a.country == "Germany" and a.import_note == "keep" and a.bad_columns == []
    assert a.timestamp == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert (b.conversion, b.feedback_rating, b.session_duration, b.country, b.timestamp) == (True, None, None, None, None)
    assert b.bad_columns == ["timestamp", "session_duration", "feedback_rating"]
    assert (c.conversion, c.feedback_rating, c.ai_success_rate, c.session_duration) == (False, None, 0.5, None)
    assert c.bad_columns == ["session_duration"]
    types = dict(VISITS_COLUMNS)
    typed = text_delivery.type_text_columns(df)
    assert typed.schema["feedback_rating"].dataType.simpleString() == types["feedback_rating"]
    assert typed.schema["timestamp"].dataType.simpleString() == "timestamp_ntz"


def test_coerce_numeric_never_raises(spark):
    df = spark.createDataFrame([("True",), ("0",), (' "4.0" ',), ("NaN",), ("#VALUE!",), (None,), ("",)], "v string")
    got = [r.n for r in text_delivery.coerce_numeric(df, {"v": "n"}).collect()]
    assert got == [1.0, 0.0, 4.0, None, None, None, None]
