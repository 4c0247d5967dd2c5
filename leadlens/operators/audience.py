"""Distinct visitors over any span of days, from small daily summaries instead of visits.

A summary is one sketch per country and day.  Sketches of several days, or of
rows for the same day that arrive later, merge into the sketch of all their
visitors, so a visitor seen on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .base import with_visit_day

# 2^14 registers: estimates stray from the exact count by about 0.8% (one standard deviation).
SKETCH_SIZE = 14


def daily_summaries(visits: DataFrame) -> DataFrame:
    """``day``, ``country_code`` and ``visitors``, a sketch of the distinct ``client_ip`` texts."""
    rows = with_visit_day(visits).where(F.col("visit_day").isNotNull() & F.col("country_code").isNotNull())
    # One row per visitor first, so that a proxy address is combined before the exchange.
    once = rows.groupBy(F.col("visit_day").alias("day"), "country_code", "client_ip").agg(F.lit(1))
    return once.groupBy("day", "country_code").agg(F.hll_sketch_agg("client_ip", SKETCH_SIZE).alias("visitors"))


def rolling_visitors(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct visitors per country on each day with rows, over the ``spans`` of days that end with it."""
    days = summaries.groupBy("country_code", "day").agg(F.hll_union_agg("visitors").alias("visitors"))
    order = Window.partitionBy("country_code").orderBy(F.unix_date("day"))
    users = [F.hll_sketch_estimate(F.hll_union_agg("visitors").over(order.rangeBetween(1 - n, 0))).alias(f"users_{n}d") for n in spans]
    return days.select("country_code", "day", *users)
