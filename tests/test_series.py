"""Breaks in weekly traffic, revenue forecasts, time curves and page health."""

import datetime as dt
import itertools
import math
import os
import random

import duckdb
import numpy as np
import pytest

from leadlens.operators import series, timing
from leadlens.plans import sales, traffic
from leadlens.plans.duckdb_sql import VISITS_WITH_DAY, week_ending
from tests.sqlcheck import assert_same_rows, duck

JOBS = {"time_to_convert_curve": (sales.time_to_convert_curve, sales.TIME_TO_CONVERT_CURVE_SQL),
        "page_health": (traffic.page_health, traffic.PAGE_HEALTH_SQL)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_jobs_match_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, folder), duck(folder), sql, rel=1e-12)


def best_cuts(values):
    """All allowed ways to cut a short series, compared one by one."""
    n = len(values)
    price = 4 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    found = []
    for k in range(n // 4):
        for cuts in itertools.combinations(range(4, n - 3), k):
            edges = [0, *cuts, n]
            if all(b - a >= 4 for a, b in zip(edges, edges[1:])):
                cost = k * price + sum(np.var(values[a:b]) * (b - a) for a, b in zip(edges, edges[1:]))
                found.append((round(cost, 6), k, list(cuts)))
    return min(found)[2]


def test_cuts_are_the_best_of_all():
    draw = random.Random(1)
    assert series.level_cuts([10] * 4 + [40] * 4) == [4]
    assert series.level_cuts([7] * 30) == [] == series.level_cuts([1, 9, 1, 9, 1, 9, 1])
    for _ in range(150):
        level, values = 10, []
        for _ in range(draw.randrange(8, 19)):
            level = draw.choice([level] * 6 + [5, 30])
            values.append(level + draw.randrange(4))
        assert series.level_cuts(values) == best_cuts(values)


def test_breaks_in_the_tables(spark, sf001):
    weeks = duck(sf001).sql(f"SELECT country_code, {week_ending()} AS w, COUNT(*) FROM ({VISITS_WITH_DAY}) WHERE visit_day IS NOT NULL GROUP BY ALL").fetchall()
    low, high = min(w for _, w, _ in weeks), max(w for _, w, _ in weeks)
    calendar = [low + dt.timedelta(7 * k) for k in range(1, (high - low).days // 7)]
    counts = {(c, w): n for c, w, n in weeks}
    expected = set()
    for country in {c for c, _, _ in weeks if c is not None}:
        values = [counts.get((country, w), 0) for w in calendar]
        edges = [0, *series.level_cuts(values), len(values)]
        expected |= {(country, calendar[b], float(np.mean(values[a:b])), float(np.mean(values[b:c]))) for a, b, c in zip(edges, edges[1:], edges[2:])}
    assert expected and set(map(tuple, traffic.traffic_breaks(spark, sf001).collect())) == expected


def test_open_leads_count_until_last_seen(spark):
    rows = [(1, "Web", True, 1.0), (2, "Web", False, 2.0), (3, "Web", True, 3.0), (3, "Web", True, 3.0), (4, "Web", True, float("nan")), (5, None, True, 1.0)]
    visits = spark.createDataFrame(rows, "visit_id long, lead_source string, conversion boolean, time_to_convert double")
    assert sorted(map(tuple, timing.time_to_convert_curve(visits).collect())) == [("Web", 1.0, 3, 1, 1 - 1 / 3), ("Web", 3.0, 1, 1, 0.0)]


def test_forecast_follows_trend_and_season():
    months = np.arange(48)
    steady = series.forecast(np.full(20, 500.0), 3)
    assert steady == pytest.approx([500.0] * 3)
    seasonal = 1000 + 400 * np.sin(2 * np.pi * months / 12)
    ahead = 1000 + 400 * np.sin(2 * np.pi * np.arange(48, 51) / 12)
    assert np.abs(series.forecast(seasonal, 3) - ahead).mean() < np.abs(1000 - ahead).mean()
    one_deal = np.full(30, 100.0)
    one_deal[25] = 1e6
    assert series.forecast(one_deal)[0] < 1000


def test_outlook_beats_the_two_month_mean(spark, data_root):
    for scale in ("sf0.01", "sf0.1", "odd"):
        rows = sales.revenue_outlook(spark, os.path.join(data_root, scale)).collect()
        products = {r.product: r for r in rows}
        assert len(rows) == 3 * len(products) and all(r.forecast >= 0 for r in rows)
        assert sum(r.holdout_error for r in products.values()) <= sum(r.baseline_error for r in products.values())


def test_outlook_of_a_short_history(spark):
    rows = [(1, "A", "01/02/2024", 10.0), (1, "A", "01/02/2024", 10.0), (2, "A", "03/04/2024", 30.0), (3, "B", None, 5.0)]
    visits = spark.createDataFrame(rows, "visit_id long, product string, date string, revenue_impact double")
    monthly = series.monthly_product_revenue(visits)
    assert [r.revenue for r in monthly.where("product = 'A'").orderBy("month").collect()] == [10.0, 0.0, 30.0]
    found = series.revenue_outlook(monthly).orderBy("product", "month").collect()
    assert [(r.product, r.month, r.holdout_error) for r in found] == [(p, m, None) for p in "AB" for m in ("2024-05", "2024-06", "2024-07")]
