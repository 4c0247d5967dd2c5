"""Operators on small hand-built tables with hand-worked answers."""

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens.operators import quality, ranking, sales, scoring, slices, traffic


def test_conversion_kpi_counts_null_labels_in_visits(spark):
    df = spark.createDataFrame([(True,), (False,), (None,), (True,)], "conversion boolean")
    r = sales.conversion_kpi(df).first()
    assert (r.visits, r.conversions, r.rate) == (4, 2, 50.0)
    assert r.delta == pytest.approx(5.0)
    empty = sales.conversion_kpi(df.where("false")).first()
    assert (empty.visits, empty.rate) == (0, 0.0)


def test_rep_performance_with_and_without_domain(spark):
    df = spark.createDataFrame([("a", 100.0), ("a", 200.0), ("b", 100.0), (None, 999.0)],
                               "sales_rep string, revenue_impact double")
    assert sales.rep_performance(df).first().mean_rep_revenue == 200.0
    reps = spark.createDataFrame([("a",), ("b",), ("idle",)], "sales_rep string")
    assert sales.rep_performance(df, reps=reps).first().mean_rep_revenue == pytest.approx(133.333333, 1e-6)


def test_revenue_forecast_by_time_and_by_label(spark):
    df = spark.createDataFrame([("15/01/2024", 100.0), ("15/02/2024", 200.0), ("15/03/2024", 400.0)],
                               "date string, revenue_impact double")
    by_time = {r.month: r.forecast for r in sales.revenue_forecast(df).collect()}
    assert by_time == {"2024-01": pytest.approx(105.0), "2024-02": pytest.approx(157.5),
                       "2024-03": pytest.approx(315.0)}
    by_label = {r.label: r.forecast for r in sales.revenue_forecast(df, order="label").collect()}
    assert by_label == {"Feb 2024": pytest.approx(210.0), "Jan 2024": pytest.approx(157.5),
                        "Mar 2024": pytest.approx(262.5)}


def test_quarter_over_quarter_uses_previous_observed_quarter(spark):
    rows = [("05/01/2024", "x", 10), ("06/01/2024", "x", 20),
            ("05/07/2024", "y", 1), ("06/07/2024", "z", 2), ("07/07/2024", "z", None)]
    df = spark.createDataFrame(rows, "date string, client_ip string, session_duration int")
    r = traffic.quarter_over_quarter(df).first()
    assert (r.quarter, r.previous_quarter, r.users, r.previous_users, r.users_delta) == ("2024Q3", "2024Q1", 2, 1, 1)
    assert (r.sessions, r.previous_sessions, r.sessions_delta) == (2, 2, 0)


def test_funnel_reverse_text_order(spark):
    rows = [("Awareness",)] * 8 + [("Interest",)] * 4 + [("Purchase",)] * 2 + [(None,)]
    df = spark.createDataFrame(rows, "funnel_stage string")
    got = {r.funnel_stage: (r.position, r.percent_of_first) for r in sales.funnel(df).collect()}
    assert got == {"Purchase": (1, 100.0), "Interest": (2, 200.0), "Awareness": (3, 400.0)}


def test_executive_cube_holds_each_visitor_once(spark):
    # Made-up visits of three visitors.
    rows = [("01/02/2024", "x", "new", "1"), ("02/02/2024", "x", "old", "1"), ("03/02/2024", "y", "new", "1"),
            ("03/02/2024", None, "new", "2"), ("03/02/2024", "x", None, "3"), ("03/02/2024", "x", "new", None)]
    visits = spark.createDataFrame([(*r, "rep", True, 1.0) for r in rows], "date string, country string, customer_type string, "
                                   "client_ip string, sales_rep string, conversion boolean, revenue_impact double")
    cube = sales.executive_cube(visits)
    assert {(r.country, r.customer_type): r.users for r in cube.collect()} == {
        (None, None): 3, ("x", None): 2, ("y", None): 1, (None, "new"): 2, (None, "old"): 1,
        ("x", "new"): 1, ("x", "old"): 1, ("y", "new"): 1}
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[[^\]]*pick#[^\]]*client_ip#", plan)


def test_exact_quantiles_match_numpy_with_a_hot_value(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(1500, 0.25)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = {r.prob: r.value for r in ranking.exact_quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.9]).collect()}
    for p, v in got.items():
        assert v == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)


def test_positions_are_a_permutation_in_order(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), float(rng.integers(0, 5))) for i in range(2000)] + [(5000, 1.0)] * 3
    df = spark.createDataFrame(rows, "k long, s double")
    got = ranking.positions(df, [F.col("s"), F.col("k")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(len(rows)))
    ordered = [(r.s, r.k) for r in got]
    assert ordered == sorted(ordered)


def test_roc_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.1, False), (0.5, False), (0.5, True), (0.9, True), (None, True)],
                               "conversion_proba double, conversion boolean")
    r = scoring.roc_auc(df).first()
    assert (r.positives, r.negatives, r.roc_auc) == (2, 2, 0.875)


def test_roc_auc_matches_brute_force_per_group(spark):
    rng = np.random.default_rng(11)
    rows = [(g, float(np.round(rng.random(), 2)), bool(rng.random() < 0.3)) for g in "abc" for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, conversion_proba double, conversion boolean")
    got = {r.g: r.roc_auc for r in scoring.roc_auc(df, group="g").collect()}
    for g in "abc":
        pos = np.array([s for gg, s, y in rows if gg == g and y])
        neg = np.array([s for gg, s, y in rows if gg == g and not y])
        brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        assert got[g] == pytest.approx(brute, abs=1e-12)


def test_model_acceptance_limits_are_strict(spark):
    metrics = spark.createDataFrame([(0.70, 0.80), (0.71, 0.76), (None, 0.9)], "accuracy double, roc_auc double")
    assert [r.accepted for r in scoring.acceptance(metrics).collect()] == [False, True, False]


def test_filter_segment_empty_lists_keep_nulls(spark):
    df = spark.createDataFrame([("A", "New", "01/01/2024"), ("B", None, "01/01/2024"), (None, "New", None)],
                               "country string, customer_type string, date string")
    assert slices.filter_segment(df, [], []).count() == 3
    assert slices.filter_segment(df, ["A", "B"], None).count() == 2
    assert slices.filter_segment(df, None, None, "2024Q1").count() == 2


def test_filter_period_month_matches_every_year(spark):
    df = spark.createDataFrame([("15/03/2023",), ("15/03/2024",), ("15/04/2024",), (None,)], "date string")
    assert slices.filter_period(df, "monthly", "March").count() == 2
    assert slices.filter_period(df, "yearly", 2024).count() == 2
    with pytest.raises(ValueError):
        slices.filter_period(df, "weekly", 1)


def test_filter_by_score_requires_the_column(spark):
    df = spark.createDataFrame([(0.6,), (0.59,), (None,)], "conversion_proba double")
    assert slices.filter_by_score(df, 0.6).count() == 1
    with pytest.raises(ValueError, match="conversion_proba"):
        slices.filter_by_score(df.withColumnRenamed("conversion_proba", "p"))


def test_validate_visits_lists_rules_in_order(spark):
    rows = [(1, 0, -5, 0, 1.5, "31/02/2023"), (2, 3, 10, 2, 0.5, "01/01/2024"), (3, None, None, None, float("nan"), None)]
    df = spark.createDataFrame(rows, "visit_id long, feedback_rating byte, session_duration int, "
                                     "pages_per_visit short, ai_success_rate float, date string")
    got = {r.visit_id: r.broken for r in quality.validate_visits(df).collect()}
    assert got == {1: ["rating", "duration", "pages", "success", "date"]}


def test_dedupe_keeps_one_copy_per_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "visit_id long, x string")
    assert sorted(r.visit_id for r in quality.dedupe_visits(df).collect()) == [1, 2]


def test_top_countries_null_mean_sorts_last(spark):
    df = spark.createDataFrame([("A", 10), ("B", None), ("C", 30), (None, 99)], "country string, session_duration int")
    got = [(r.country, r.position) for r in traffic.top_countries_by_duration(df, 10).orderBy("position").collect()]
    assert got == [("C", 1), ("A", 2), ("B", 3)]


def test_dimension_values_calendar_order(spark):
    df = spark.createDataFrame([("r2", "X", "New", "15/03/2024"), ("r1", "x", None, "15/01/2023")],
                               "sales_rep string, country string, customer_type string, date string")
    got = {(r.dimension, r.value): r.position for r in slices.dimension_values(df).collect()}
    assert got[("month", "January")] == 1 and got[("month", "March")] == 2
    assert got[("country", "X")] == 1 and got[("country", "x")] == 2
    assert got[("year", "2023")] == 1 and ("customer_type", None) not in got
