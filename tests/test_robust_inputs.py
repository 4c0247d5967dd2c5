"""Unusual but valid inputs: many levels, extreme money, folder tables, rewritten tables."""

import os

import pytest
from pyspark.sql import functions as F

from leadlens.functions.dates import parse_day
from leadlens.model.features import feature_array, fit_layout, set_indicators
from leadlens.operators.base import money_mean, money_sum
from leadlens.operators.scoring import best_new_leads, score_calibration, threshold_sensitivity
from leadlens.plans import models, streams
from leadlens.plans.sales import conversion_kpi, monthly_revenue
from leadlens.sources.text_delivery import coerce_numeric


def test_five_thousand_levels(spark):
    df = spark.range(5000).select("id", F.format_string("rep%05d", "id").alias("rep"))
    ones = {r.id: r.ones for r in set_indicators(df, ["rep"]).collect()}
    assert ones[0] == [] and ones[4999] == ["rep_rep04999"]
    row = feature_array(df, fit_layout(df, [], ["rep"], scale=False)).where("id = 7").first()
    assert len(row.features) == 4999 and row.features[6] == 1.0 == sum(row.features)


def test_money_keeps_very_large_and_very_small_values(spark):
    df = spark.createDataFrame([(1e22,), (5.0,), (0.0000004,), (None,), (float("nan"),)], "m double")
    assert df.agg(money_sum("m")).first()[0] == pytest.approx(1e22)
    small = df.where("m < 10")
    assert small.agg(money_sum("m")).first()[0] == pytest.approx(5.0000004, abs=1e-12)
    assert small.agg(money_mean("m")).first()[0] == pytest.approx(2.5000002, abs=1e-12)


def test_text_forms_end_where_the_text_ends(spark):
    texts = ["03/04/2024", "03/04/2024\n", "03/04/2024 99:99", "03/04/2024 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is not None for r in df.select(parse_day("t")).collect()] == [True, False, False, True]
    numbers = spark.createDataFrame([("4\n",), ("4",)], "t string")
    assert [r.n for r in coerce_numeric(numbers, {"t": "n"}).collect()] == [None, 4.0]


def test_streams_read_a_table_of_several_files(spark, data_root, scratch):
    visits = spark.read.parquet(os.path.join(data_root, "sf0.001", "visits.parquet"))
    visits.repartition(4).write.parquet(f"{scratch}/visits.parquet")
    assert streams.stream_conversion_kpi(spark, scratch).collect() == conversion_kpi(spark, scratch).collect()
    once = visits.dropDuplicates(["visit_id"])
    once.write.parquet(f"{scratch}/once/visits.parquet")
    months = lambda df: {r.month: r.revenue for r in df.collect()}
    assert months(streams.stream_monthly_revenue(spark, scratch)) == months(monthly_revenue(spark, f"{scratch}/once"))


def test_a_rewritten_table_gets_a_new_model_folder(spark, data_root, scratch):
    visits = spark.read.parquet(os.path.join(data_root, "sf0.001", "visits.parquet")).coalesce(1).cache()
    visits.write.parquet(f"{scratch}/visits.parquet")
    before = models.model_folder(spark, scratch, "lead")
    assert models.model_folder(spark, scratch, "lead") == before
    visits.withColumn("conversion", ~F.col("conversion")).write.mode("overwrite").parquet(f"{scratch}/visits.parquet")
    assert models.model_folder(spark, scratch, "lead") != before


def test_calibration_thresholds_and_best_leads(spark):
    df = spark.createDataFrame([(1, 0.1, False), (2, 0.2, True), (3, 0.2, False), (4, 0.9, True), (5, None, True)],
                               "visit_id long, conversion_proba double, conversion boolean")
    got = {r.decile: (r.rows, r.conversions, r.observed_rate) for r in score_calibration(df).collect()}
    assert got == {1: (1, 0, 0.0), 3: (2, 1, 0.5), 8: (1, 1, 1.0)}
    rows = {r.threshold_pct: tuple(r)[1:] for r in threshold_sensitivity(df).collect()}
    assert len(rows) == 21 and rows[20] == (3, 2, 0, 2 / 3, 1.0) and rows[95] == (0, 0, 2, None, 0.0)
    leads = df.select("visit_id", F.lit("rep").alias("sales_rep"), F.lit("p").alias("product"), F.lit("i").alias("industry"),
                      F.lit(1).alias("session_duration"), "conversion_proba")
    assert [(r.position, r.visit_id) for r in best_new_leads(leads.unionAll(leads), threshold=0.2).collect()] == [(1, 4), (2, 2), (3, 3)]
