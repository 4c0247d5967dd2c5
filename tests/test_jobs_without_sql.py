"""Jobs whose result has no SQL statement: approximate, schema and round-trip checks."""

import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadlens.functions.dates import parse_day, week_ending
from leadlens.operators import traffic
from leadlens.plans import features, ingest, profile as profile_jobs, traffic as traffic_jobs
from leadlens.schema import VISITS_COLUMNS
from leadlens.sources.tables import read_visits


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    visits = read_visits(spark, sf001)
    exact = {r.country_code: r.users for r in traffic.users_by_country(visits).collect()}
    approx = {r.country_code: r.users for r in traffic_jobs.approx_users_by_country(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    weekly = visits
    approx_w = {r.week_ending: r.users for r in traffic_jobs.approx_weekly_users(spark, sf001).collect()}
    exact_w = {r.w: r.u for r in weekly.select(week_ending(parse_day("date")).alias("w"), "client_ip")
               .where("w IS NOT NULL").groupBy("w").agg(F.count_distinct("client_ip").alias("u")).collect()}
    assert set(exact_w) == set(approx_w)
    assert all(abs(approx_w[k] - exact_w[k]) <= 0.05 * exact_w[k] for k in exact_w)


def test_approx_quartiles_within_one_percent_of_rank(spark, sf001):
    approx = {r.column: r for r in profile_jobs.approx_describe_numeric(spark, sf001).collect()}
    exact = {r.column: r for r in profile_jobs.describe_numeric(spark, sf001).collect()}
    table = pq.read_table(os.path.join(sf001, "visits.parquet"))
    for col, row in approx.items():
        assert (row.n, row.min, row.max) == (exact[col].n, exact[col].min, exact[col].max)
        values = np.sort(np.array([v for v in table[col].to_pylist() if v is not None and v == v], dtype=float))
        n = len(values)
        for p, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            lo, hi = np.searchsorted(values, got, "left"), np.searchsorted(values, got, "right") - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (col, p)


def test_numeric_columns_follow_the_table_schema(spark, sf001):
    got = [(r.position, r.column_name, r.data_type) for r in profile_jobs.numeric_columns(spark, sf001).collect()]
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    want = [(i, c, t) for i, (c, t) in enumerate(VISITS_COLUMNS, start=1) if t in numeric]
    assert got == want


def test_stratified_split_on_the_table(spark, sf001):
    s = features.stratified_split(spark, sf001)
    ids = s.groupBy("conversion", "split").agg(F.count_distinct("visit_id").alias("n")).collect()
    per = {}
    for r in ids:
        per.setdefault(r.conversion, {})[r.split] = r.n
    for counts in per.values():
        total = counts["test"] + counts["train"]
        assert abs(counts["test"] - round(0.2 * total)) <= 1
    assert s.groupBy("visit_id").agg(F.count_distinct("split").alias("k")).where("k > 1").count() == 0
    again = features.stratified_split(spark, sf001)
    assert s.exceptAll(again).count() == 0


def test_csv_export_of_the_whole_table_reads_back_by_header(spark, sf001):
    back = ingest.export_visits_csv(spark, sf001)
    visits = read_visits(spark, sf001)
    assert back.columns == visits.columns and back.count() == visits.count()
    typed = back.select(*[F.col(c).cast(t).alias(c) for c, t in VISITS_COLUMNS])
    clean = visits.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if t in ("float", "double") else F.col(c)
                            for c, t in VISITS_COLUMNS])
    assert typed.exceptAll(clean).count() == 0 and clean.exceptAll(typed).count() == 0


def test_score_scenarios_rows_nulls_and_verdicts(spark, odd):
    from leadlens.plans.models import score_scenarios
    inputs = {r["scenario_id"]: r for r in pq.read_table(os.path.join(odd, "whatif_inputs.parquet")).to_pylist()}
    got = {r.scenario_id: r for r in score_scenarios(spark, odd).collect()}
    assert set(got) == set(inputs)
    cols = ["session_duration", "pages_per_visit", "ai_success_rate", "bounce_rate", "feedback_rating"]
    for sid, r in got.items():
        if any(inputs[sid][c] is None for c in cols):
            assert r.conversion_proba is None and r.verdict is None
        else:
            assert 0.0 <= r.conversion_proba <= 1.0
            assert r.verdict == ("Will Convert" if r.conversion_proba > 0.5 else "Will Not Convert")


def test_feature_importance_names_and_total(spark, sf001):
    from leadlens.plans.models import feature_importance
    rows = feature_importance(spark, sf001).orderBy("position").collect()
    names = [r.feature for r in rows]
    assert len(names) == len(set(names))
    assert {"session_duration", "time_to_convert"} <= set(names)
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))
