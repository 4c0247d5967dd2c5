"""Distinct visitors over spans of days from stored summaries."""

import os

import pytest

from leadlens.operators.audience import daily_summaries, rolling_visitors
from leadlens.plans import traffic
from leadlens.plans.duckdb_sql import VISITS_WITH_DAY
from leadlens.sources.tables import read_visits
from tests.sqlcheck import duck

EXACT_SQL = f"""
WITH v AS (SELECT DISTINCT country_code, visit_day AS day, client_ip FROM ({VISITS_WITH_DAY}) WHERE visit_day IS NOT NULL AND country_code IS NOT NULL),
d AS (SELECT DISTINCT country_code, day FROM v)
SELECT d.country_code, d.day, COUNT(DISTINCT CASE WHEN v.day = d.day THEN client_ip END),
       COUNT(DISTINCT CASE WHEN v.day > d.day - 7 THEN client_ip END), COUNT(DISTINCT client_ip)
FROM d JOIN v ON v.country_code = d.country_code AND v.day BETWEEN d.day - 27 AND d.day GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_lie_close_to_exact_counts(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = {row[:2]: row[2:] for row in duck(folder).sql(EXACT_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in traffic.rolling_visitors(spark, folder).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= max(1, 0.05 * b) for key in exact for a, b in zip(found[key], exact[key]))


def test_summaries_of_later_rows_merge(spark, sf001):
    visits = read_visits(spark, sf001).where("country_code = 'USA'")
    parts = [visits.where(f"visit_id % 3 = {k}") for k in range(3)]
    merged = daily_summaries(parts[0]).unionByName(daily_summaries(parts[1])).unionByName(daily_summaries(parts[2]))
    whole = {r.day: r.users_28d for r in rolling_visitors(daily_summaries(visits)).collect()}
    assert all(abs(r.users_28d - whole[r.day]) <= max(1, 0.02 * whole[r.day]) for r in rolling_visitors(merged).collect())
