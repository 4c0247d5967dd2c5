"""Sessions, attribution, paths and retention: against reference SQL and hand-worked rows."""

import datetime as dt
import os

import pytest

from leadlens.operators import journeys as ops
from leadlens.plans import journeys
from tests.sqlcheck import assert_same_rows, duck

JOBS = {
    "visitor_sessions": (journeys.visitor_sessions, journeys.VISITOR_SESSIONS_SQL),
    "deal_attribution": (journeys.deal_attribution, journeys.DEAL_ATTRIBUTION_SQL),
    "conversion_paths": (journeys.conversion_paths, journeys.CONVERSION_PATHS_SQL),
    "visitor_retention": (journeys.visitor_retention, journeys.VISITOR_RETENTION_SQL),
}
SCHEMA = ("visit_id long, client_ip string, timestamp timestamp_ntz, uri_stem string, conversion boolean, lead_source string, "
          "revenue_impact double, date string")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, folder), duck(folder), sql)


def visits(spark, rows):
    """Rows of (visit_id, client_ip, minutes after nine, page, conversion, channel)."""
    nine = dt.datetime(2024, 3, 1, 9)
    return spark.createDataFrame([(i, ip, None if m is None else nine + dt.timedelta(minutes=m), page, deal, channel, 10.0, None)
                                  for i, ip, m, page, deal, channel in rows], SCHEMA)


def test_session_goes_on_across_hours_and_midnight(spark):
    every = [(i, "proxy", 20 * i, f"/{i}", i == 50, None) for i in range(60)]  # 20 hours without a long gap
    found = ops.visitor_sessions(visits(spark, every + every[3:5] + [(99, "proxy", 59 * 20 + 31, None, None, None), (100, None, 1, "/", True, None)]))
    assert [(r.visits, r.entry_page, r.exit_page, r.converted) for r in found.orderBy("session_start").collect()] == [
        (60, "/0", "/59", True), (1, None, None, False)]


def test_source_is_the_latest_earlier_visit(spark):
    rows = [(1, "a", 0, "/", False, "Ads"), (2, "a", 300, "/", None, None), (3, "a", 300, "/", True, "Mail"),
            (4, "a", 301, "/", True, "Web"), (5, "b", 0, "/", True, "Ads"), (6, None, 5, "/", True, "Ads"), (7, "a", None, "/", True, "Ads")]
    deals = ops.deal_attribution(visits(spark, rows + rows[3:4]))
    assert {r.visit_id: (r.source_visit_id, r.source_channel) for r in deals.collect()} == {
        3: (1, "Ads"), 4: (3, "Mail"), 5: (None, None), 6: (None, None), 7: (None, None)}
    assert {r.source_channel: (r.deals, r.revenue) for r in ops.channel_credit(deals).collect()} == {
        "Ads": (1, 10.0), "Mail": (1, 10.0), None: (3, 30.0)}


def test_paths_keep_order_and_count_a_journey_once(spark):
    rows = [(i, "v", 90 * i, page, page == "C" and i != 4, None) for i, page in enumerate(["A", "B", "C?x=1", "A", "C", "C"])]
    rows[2] = (2, "v", 180, "C?x=1", True, None)
    found = {r.path: r.journeys for r in ops.conversion_paths(ops.journeys(visits(spark, rows)), 0.6).collect()}
    assert found == {"A > C": 2}
    everything = {r.path for r in ops.conversion_paths(ops.journeys(visits(spark, rows)), 0.1).collect()}
    assert everything == {"A > B", "A > C", "B > C", "A > B > C", "C > C", "A > C > C"}


def test_no_visits(spark):
    none = visits(spark, [(1, "a", 0, "/", True, None)]).where("false")
    for found in (ops.visitor_sessions(none), ops.deal_attribution(none), ops.conversion_paths(ops.journeys(none)), ops.visitor_retention(none)):
        assert found.count() == 0
