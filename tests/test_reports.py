"""Report bundles equal their member operators over the same slice."""

import pytest

from leadlens.model.forest import ForestParams, train_lead_model
from leadlens.operators import sales, scoring, traffic
from leadlens.operators.slices import filter_rep, filter_segment
from leadlens.plans import duckdb_sql as sql, reports
from leadlens.sources.tables import read_visits
from tests.sqlcheck import duck


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: str(r[0]))


def _approx_rows(df):
    return [tuple(pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in r) for r in _rows(df)]


def test_traffic_bundle_matches_members(spark, sf001):
    visits = read_visits(spark, sf001)
    bundle = reports.traffic_report(visits, ["Germany", "India"], ["New", "Partner"])
    seg = filter_segment(visits, ["Germany", "India"], ["New", "Partner"])
    assert _rows(bundle["users_by_country"]) == _rows(traffic.users_by_country(seg))
    assert _rows(bundle["quarter_over_quarter"]) == _rows(traffic.quarter_over_quarter(seg))
    assert _rows(bundle["weekly_users"]) == _rows(traffic.weekly_users(seg))
    table = reports.as_table(bundle)
    assert {r.section for r in table.select("section").distinct().collect()} == set(bundle)


def test_sales_bundle_scores_once_and_matches_members(spark, sf001):
    visits = read_visits(spark, sf001)
    scorer, _ = train_lead_model(visits, ForestParams(num_trees=10, max_depth=5, min_leaf=5))
    bundle = reports.sales_report(visits, scorer, "Mara Quillon", "quarterly", "2023Q4")
    s = filter_rep(visits, "Mara Quillon", "quarterly", "2023Q4")
    assert _rows(bundle["funnel"]) == _rows(sales.funnel(s))
    assert _rows(bundle["conversion_kpi"]) == _rows(sales.conversion_kpi(s))
    # Means of scores may differ in the last bit with the summation order.
    assert _rows(bundle["product_forecast"]) == _approx_rows(scoring.product_forecast(scorer.score(s)))


def test_bundle_release_keeps_tables_usable(spark, sf001):
    visits = read_visits(spark, sf001)
    bundle = reports.traffic_report(visits, ["Germany"], ["New"])
    before = _rows(bundle["device_share"])
    bundle.release()
    assert _rows(bundle["device_share"]) == before


def test_executive_bundle_values(spark, sf001):
    visits = read_visits(spark, sf001)
    scorer, _ = train_lead_model(visits, ForestParams(num_trees=10, max_depth=5, min_leaf=5), evaluate=False)
    bundle = reports.executive_report(visits, scorer, ["Germany", "India"], ["New"], "2024Q2")
    con = duck(sf001)
    con.execute(f"""CREATE TEMP TABLE s AS SELECT * FROM ({sql.VISITS_WITH_DAY}) WHERE country IN ('Germany', 'India')
                    AND customer_type = 'New' AND visit_day BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'""")
    one = lambda query: con.sql(query).fetchall()[0]
    n, won, revenue, reps = one(f"SELECT COUNT(*), COUNT_IF(conversion), {sql.money_sum0()}, COUNT(DISTINCT sales_rep) FROM s")
    kpi = bundle["conversion_kpi"].first()
    assert n > 50 and (kpi.visits, kpi.conversions) == (n, won) and kpi.rate == pytest.approx(100 * won / n)
    assert bundle["health_band"].first().band == ("Poor" if 100 * won / n < 50 else "OK" if 100 * won / n < 75 else "Good")
    assert bundle["revenue_kpi"].first()[0] == pytest.approx(revenue)
    assert bundle["rep_performance"].first().mean_rep_revenue == pytest.approx(one(f"SELECT {sql.money_sum0()} FROM s WHERE sales_rep IS NOT NULL")[0] / reps)
    months = con.sql(f"SELECT strftime(visit_day, '%Y-%m'), {sql.money_sum0()} FROM s GROUP BY 1 ORDER BY 1").fetchall()
    assert [(r.month, r.revenue) for r in bundle["revenue_forecast"].orderBy("month").collect()] == months
    countries = dict(con.sql(f"SELECT country_code, {sql.money_sum0()} FROM s WHERE country_code IS NOT NULL GROUP BY 1").fetchall())
    assert {r[0]: r[1] for r in bundle["revenue_by_country"].select("country_code", "revenue").collect()} == countries
    scores = scorer.score(filter_segment(visits, ["Germany", "India"], ["New"], "2024Q2")).toPandas().groupby("sales_rep").conversion_proba.mean()
    found = {r[0]: r[1] for r in bundle["rep_effectiveness"].collect()}
    assert found == pytest.approx(scores.to_dict())
