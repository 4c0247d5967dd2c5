"""Weekly and monthly series: breaks in their level and what comes next.

Series are aggregated first, so each one is a few hundred numbers, and the
work on them is dealt out by series.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import week_ending
from .base import money_sum, with_visit_day

# What runs in Spark's Python workers travels with its code, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weekly_rows(visits: DataFrame, by: str = "country_code") -> DataFrame:
    """``by``, ``week_ending`` and ``visits`` for every week strictly between the table's first and last, 0 without rows."""
    rows = with_visit_day(visits).where(F.col("visit_day").isNotNull()).select(by, week_ending().alias("week_ending"))
    counts = rows.groupBy(by, "week_ending").agg(F.count(F.lit(1)).alias("visits"))
    # One row: the calendar of the whole table.
    span = counts.agg(F.min("week_ending").alias("low"), F.max("week_ending").alias("high"))
    inner = span.where(F.date_diff("high", "low") > 7).select(
        F.explode(F.sequence(F.date_add("low", 7), F.date_add("high", -7), F.expr("INTERVAL 7 DAYS"))).alias("week_ending"))
    series = counts.select(by).where(F.col(by).isNotNull()).distinct().crossJoin(F.broadcast(inner))
    return series.join(counts, [by, "week_ending"], "left").select(by, "week_ending", F.coalesce("visits", F.lit(0)).alias("visits"))


def level_cuts(values: Sequence[float], shortest: int = 4, penalty: float = 4.0) -> list[int]:
    """Where a series moves to a new level: the first position of each new stretch.

    Of all ways to cut it into stretches of at least ``shortest`` values, the one
    with the least sum of squared distances from the stretches' means plus
    ``penalty`` x ln(n) x noise per cut.  The noise is half the mean squared
    difference of neighbours, which hardly sees a lasting change.  Ties go to
    fewer cuts, then to earlier ones.
    """
    x, n = np.asarray(values, float), len(values)
    if n < 2 * shortest:
        return []
    price = penalty * math.log(n) * np.mean(np.diff(x) ** 2) / 2
    total, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    exact = 1e-9 * max(1.0, squares[-1])  # costs this close are equal but for rounding
    best: list[tuple[float, int, list[int]] | None] = [None] * (n + 1)
    best[0] = (-price, -1, [])
    for end in range(shortest, n + 1):
        for start in range(end - shortest + 1):
            if best[start] is None:
                continue
            spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
            cost, cuts, places = best[start]
            found = (cost + price + max(spread, 0.0), cuts + 1, places + [start] if start else [])
            held = best[end]
            if held is None or found[0] < held[0] - exact or found[0] <= held[0] + exact and found[1:] < held[1:]:
                best[end] = found
    return best[n][2]


def traffic_breaks(weekly: DataFrame, by: str = "country_code") -> DataFrame:
    """The weeks in which a series moved to a new lasting level, with the means before and after."""

    def breaks(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week_ending")
        values = series["visits"].to_numpy(float)
        cuts = level_cuts(values)
        edges = [0, *cuts, len(values)]
        means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({by: series[by].iloc[0], "week_ending": series["week_ending"].iloc[cuts].to_numpy(),
                             "mean_before": means[:-1], "mean_after": means[1:]}, columns=[by, "week_ending", "mean_before", "mean_after"])

    return weekly.groupBy(by).applyInPandas(breaks, f"`{by}` string, week_ending date, mean_before double, mean_after double")


def monthly_product_revenue(visits: DataFrame) -> DataFrame:
    """``product``, ``month`` (its first day) and ``revenue`` for every month of the table, 0 without rows; each visit once."""
    columns = ["visit_id", "product", "visit_day", "revenue_impact"]
    once = with_visit_day(visits).select(columns).where(F.col("visit_day").isNotNull()).distinct()
    # One row: the calendar of the whole table.
    span = once.agg(F.trunc(F.min("visit_day"), "month").alias("low"), F.trunc(F.max("visit_day"), "month").alias("high")).where("low IS NOT NULL")
    months = span.select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    sold = once.where(F.col("product").isNotNull()).groupBy("product", F.trunc("visit_day", "month").alias("month")).agg(
        money_sum("revenue_impact").alias("revenue"))
    series = visits.select("product").where(F.col("product").isNotNull()).distinct().crossJoin(F.broadcast(months))
    return series.join(sold, ["product", "month"], "left").select("product", "month", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def smooth(values: np.ndarray, level_rate: float, trend_rate: float, season_rate: float, ahead: int = 1,
           damping: float = 0.9, period: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Exponential smoothing with a damped trend and a yearly season.

    Returns the forecast of each value from those before it, and of the next
    ``ahead`` values.  A surprise of more than three times the usual one counts
    as that much, so that a single huge deal doesn't lift the forecast for months.
    """
    n = len(values)
    level, trend, season = float(np.median(values[:3])), 0.0, np.zeros(period)
    usual, fitted = float(np.mean(np.abs(np.diff(values[:6])))) if n > 1 else 0.0, np.empty(n)
    for i, value in enumerate(values):
        expected = level + damping * trend
        fitted[i] = expected + season[i % period]
        surprise = value - fitted[i]
        limit = 3 * max(usual, abs(level) / 20)
        usual += 0.1 * (min(abs(surprise), 2 * limit) - usual) if usual else abs(surprise)
        surprise = min(max(surprise, -limit), limit) if limit else surprise
        new = expected + level_rate * surprise
        trend = damping * trend + trend_rate * (new - level - damping * trend)
        level = new
        season[i % period] += season_rate * (1 - level_rate) * surprise
    steps = np.arange(1, ahead + 1)
    future = level + trend * np.cumsum(damping ** steps) + season[(n + steps - 1) % period]
    return np.maximum(fitted, 0), np.maximum(future, 0)


RATES = [(level, trend, season) for level in (0.03, 0.1, 0.2, 0.4) for trend in (0.0, 0.1) for season in (0.0, 0.2)]


def forecast(values: np.ndarray, ahead: int = 1) -> np.ndarray:
    """The next values, with the smoothing rates that would have done best so far."""
    skipped = min(3, len(values) - 1)
    error = lambda rates: np.abs(smooth(values, *rates)[0] - values)[skipped:].mean()
    return smooth(values, *min(RATES, key=error), ahead=ahead)[1]


def revenue_outlook(monthly: DataFrame, ahead: int = 3, held_out: int = 6, growth: float = 1.05) -> DataFrame:
    """Each product's revenue for the next ``ahead`` months, and how well the method did lately.

    ``holdout_error`` is the mean absolute error over the last ``held_out``
    months, each forecast from earlier months alone; ``baseline_error`` is that of
    the mean of the two months before times ``growth``.  Both are null if a
    month has fewer than two before it.
    """

    def outlook(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month")
        values = series["revenue"].to_numpy(float)
        errors = [None, None]
        if len(values) >= held_out + 2:
            known = range(len(values) - held_out, len(values))
            errors = [float(np.mean([abs(forecast(values[:i])[0] - values[i]) for i in known])),
                      float(np.mean([abs(growth * values[i - 2:i].mean() - values[i]) for i in known]))]
        last = pd.Period(series["month"].iloc[-1], "M")
        return pd.DataFrame({"product": series["product"].iloc[0], "month": [str(last + k) for k in range(1, ahead + 1)],
                             "forecast": forecast(values, ahead), "holdout_error": errors[0], "baseline_error": errors[1]})

    return monthly.groupBy("product").applyInPandas(
        outlook, "product string, month string, forecast double, holdout_error double, baseline_error double")
