"""Loading deliveries, quarantined rows, stored reports, model choice and empty input."""

import pytest
from pyspark.sql import functions as F

from leadlens.model.forest import BoostedParams, train_lead_model
from leadlens.operators import drift, traffic
from leadlens.operators.quality import add_new_visits, with_broken_rules
from leadlens.plans import ingest, reports
from leadlens.sources.tables import read_lead_batch, read_visits
from leadlens.sources.text_delivery import type_text_columns


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_delivered_rows_without_key_or_column(spark):
    visits = spark.createDataFrame([(1, "a", 1.5)], "visit_id long, country string, cost double")
    delivery = spark.createDataFrame([(1, "b"), (2, "c"), (2, "c"), (None, "d")], "visit_id long, country string")
    assert sorted(map(tuple, add_new_visits(visits, delivery).collect())) == [(1, "a", 1.5), (2, "c", None)]


def _written_tables(spark, monkeypatch, job, data_dir):
    paths = {}
    write = ingest.write_table
    monkeypatch.setattr(ingest, "write_table", lambda df, path, **kw: paths.setdefault(path.rsplit("/", 1)[1], write(df, path, **kw)))
    result = job(spark, data_dir)
    return result, {name: spark.read.parquet(path) for name, path in paths.items()}


def test_ingest_stores_rows_with_bad_values_apart(spark, sf001, monkeypatch):
    result, tables = _written_tables(spark, monkeypatch, ingest.ingest_visit_text, sf001)
    assert _same(tables["quarantine"], result.where(F.size("bad_columns") > 0))
    assert not tables["quarantine"].isEmpty()


def test_validation_stores_clean_and_broken_rows(spark, sf001, monkeypatch):
    _, tables = _written_tables(spark, monkeypatch, ingest.validate_visits, sf001)
    checked = with_broken_rules(read_visits(spark, sf001))
    assert _same(tables["clean"], checked.where(F.size("broken") == 0).drop("broken"))
    assert _same(tables["quarantine"], checked.where(F.size("broken") > 0))


def test_report_job_equals_its_bundle_and_leaves_nothing_cached(spark, sf001):
    spark.catalog.clearCache()
    stored = reports.traffic_report_job(spark, sf001)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    bundle = reports.traffic_report(read_visits(spark, sf001), reports.SEGMENT["countries"],
                                    reports.SEGMENT["customer_types"], reports.SEGMENT["quarter"])
    assert _same(stored, reports.as_table(bundle))
    bundle.release()


def test_quarter_change_for_a_named_first_quarter(spark):
    rows = [("01/02/2024", "a", 5), ("01/05/2024", "a", None), ("02/05/2024", "b", 7)]
    visits = spark.createDataFrame(rows, "date string, client_ip string, session_duration int")
    assert tuple(traffic.quarter_over_quarter(visits).first()) == ("2024Q2", 2, 1, "2024Q1", 1, 1, 1, 0)
    assert tuple(traffic.quarter_over_quarter(visits, "2024Q1").first()) == ("2024Q1", 1, 1, None, 0, 0, 1, 1)


def test_drift_of_hand_worked_rows_and_of_an_empty_batch(spark):
    schema = "n int, flag boolean, t string"
    old = spark.createDataFrame([(1, True, "a"), (2, True, "a"), (3, False, "b"), (4, None, None)], schema)
    new = spark.createDataFrame([(3, True, "a"), (4, True, "A"), (None, True, "b")], schema)
    got = {r[0]: tuple(r[1:]) for r in drift.input_drift(old, new, ["n"], ["flag"], ["t"]).collect()}
    assert got["n"] == (0.0, pytest.approx(1 / 3), 0.5, None)
    assert got["flag"] == (0.25, 0.0, pytest.approx(1 / 3), None)
    assert got["t"] == (0.25, 0.0, pytest.approx(1 / 3), 1)
    empty = {r[0]: tuple(r[1:]) for r in drift.input_drift(old, new.limit(0), ["n"], ["flag"], ["t"]).collect()}
    assert empty == {"n": (0.0, None, None, None), "flag": (0.25, None, None, None), "t": (0.25, None, None, 0)}


def test_boosted_trees_learn_and_score_new_leads(spark, sf001):
    scorer, metrics = train_lead_model(read_visits(spark, sf001), BoostedParams(rounds=5))
    quality = {r.split: r for r in metrics.collect()}
    assert quality["test"].accuracy > 0.7 and quality["test"].roc_auc > 0.75
    span = scorer.score(read_lead_batch(spark, sf001)).agg(F.min("conversion_proba"), F.max("conversion_proba")).first()
    assert 0 <= span[0] < span[1] <= 1
