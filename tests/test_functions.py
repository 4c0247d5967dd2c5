"""Column expressions on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from leadlens.functions import dates


def test_parse_day_forms(spark):
    rows = [("03/04/2024",), ("3/4/2024",), ("31/02/2023",), ("29/02/2023",), ("2024-03-05",),
            ("12/03/2024 10:11:12",), (" 03/04/2024 ",), ("n/a",), (None,), ("003/04/2024",),
            ("03/04/24",), ("2024-3-5",), ("12/03/2024 junk",)]
    df = spark.createDataFrame(rows, "date string")
    got = [r.d for r in df.select(dates.parse_day("date").alias("d")).collect()]
    assert got == [dt.date(2024, 4, 3), dt.date(2024, 4, 3), None, None, dt.date(2024, 3, 5),
                   dt.date(2024, 3, 12), dt.date(2024, 4, 3), None, None, None, None, None, None]


def test_week_ending_is_next_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 25),), (dt.date(2024, 3, 31),), (dt.date(2024, 4, 1),),
                                (None,)], "d date")
    got = [r.w for r in df.select(dates.week_ending("d").alias("w")).collect()]
    assert got == [dt.date(2024, 3, 31), dt.date(2024, 3, 31), dt.date(2024, 4, 7), None]


def test_calendar_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 9),)], "d date")
    r = df.select(dates.month_key("d").alias("m"), dates.quarter_label("d").alias("q"),
                  dates.month_label("d").alias("l"), dates.month_name("d").alias("n")).first()
    assert (r.m, r.q, r.l, r.n) == ("2024-03", "2024Q1", "Mar 2024", "March")


def test_label_columns_on_result_tables(spark):
    from leadlens.operators.labels import with_compact_labels, with_display_labels
    df = spark.createDataFrame([(2500000.0, 29.15, 0.125)], "revenue double, rate double, share double")
    r = with_display_labels(with_compact_labels(df, ["revenue"], "P"), {"rate": (1, True), "share": (2, False)}).first()
    assert (r.revenue_label, r.rate_label, r.share_label) == ("P2.5 M", f"{29.15:.1f}%", f"{0.125:.2f}")
