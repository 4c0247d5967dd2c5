"""Traffic analytics: visitors, sessions, devices, sources and bounces.

Distinct visitor counts are exact by default (``count_distinct``, which
Spark plans as a two-level aggregate so the distinct keys are spread over
the cluster).  The ``approx_`` operators use HyperLogLog++ sketches that
merge map-side and stay a few kilobytes per group whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import quarter_label, week_ending
from .base import flag_mean, over_all, rank_rows, with_visit_day

# Relative standard deviation of the HyperLogLog++ sketches; about 1% keeps
# every estimate well inside a 5% relative error.
APPROX_RSD = 0.01


def users_by_country(df: DataFrame) -> DataFrame:
    """Exact distinct client_ip per non-null country code, ranked, with the maximum."""
    agg = (df.where(F.col("country_code").isNotNull())
             .groupBy("country_code").agg(F.count_distinct("client_ip").alias("users")))
    ranked = rank_rows(agg, [F.desc("users"), F.asc("country_code")])
    return ranked.select("country_code", "users", F.col("position").cast("int"),
                         over_all(F.max("users")).alias("max_users"))


def approx_users_by_country(df: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct client_ip per non-null country code."""
    return (df.where(F.col("country_code").isNotNull())
              .groupBy("country_code")
              .agg(F.approx_count_distinct("client_ip", rsd).cast("long").alias("users")))


def _with_quarter(df: DataFrame) -> DataFrame:
    v = with_visit_day(df)
    return v.where(F.col("visit_day").isNotNull()).withColumn("quarter", quarter_label())


def busiest_quarter(df: DataFrame) -> DataFrame:
    """The quarter with the most rows (ties go to the earliest) and its row count."""
    counts = _with_quarter(df).groupBy("quarter").agg(F.count(F.lit(1)).alias("rows"))
    # One row per observed quarter: a small table.
    return counts.orderBy(F.desc("rows"), F.asc("quarter")).limit(1)


def busiest_quarter_label(df: DataFrame) -> Column:
    """The busiest quarter as a scalar subquery, for filtering without a join."""
    return busiest_quarter(df).select("quarter").scalar()


def _in_quarter(df: DataFrame, quarter) -> DataFrame:
    q = F.lit(quarter) if isinstance(quarter, str) else quarter
    v = _with_quarter(df)
    return v.where(F.col("quarter") == q).withColumn("week_ending", week_ending())


def weekly_users(df: DataFrame, quarter: str | None = None) -> DataFrame:
    """Exact distinct client_ip per week ending Sunday inside a quarter
    (the busiest one by default).  Edge weeks count only days in the quarter."""
    q = quarter if quarter is not None else busiest_quarter_label(df)
    return (_in_quarter(df, q).groupBy("week_ending")
            .agg(F.count_distinct("client_ip").alias("users")))


def weekly_sessions(df: DataFrame, quarter: str | None = None) -> DataFrame:
    """Rows with a session duration per week ending Sunday inside a quarter."""
    q = quarter if quarter is not None else busiest_quarter_label(df)
    return (_in_quarter(df, q).groupBy("week_ending")
            .agg(F.count("session_duration").alias("sessions")))


def approx_weekly_users(df: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct client_ip per week ending Sunday, over the whole span."""
    v = with_visit_day(df).where(F.col("visit_day").isNotNull())
    return (v.groupBy(week_ending().alias("week_ending"))
             .agg(F.approx_count_distinct("client_ip", rsd).cast("long").alias("users")))


def bounce_by_device(df: DataFrame) -> DataFrame:
    """Rows and bounce share (0-1, over non-null flags) per non-null device type."""
    return (df.where(F.col("device_type").isNotNull()).groupBy("device_type")
              .agg(F.count(F.lit(1)).alias("rows"), flag_mean("bounce_rate").alias("bounce_share")))


def quarter_over_quarter(df: DataFrame, quarter: str | None = None) -> DataFrame:
    """Users and sessions of a quarter (the busiest by default) against the
    latest earlier quarter that has rows, with deltas.

    Visits are aggregated once; what follows works on one row per quarter.
    """
    per_q = _with_quarter(df).groupBy("quarter").agg(
        F.count_distinct("client_ip").alias("users"),
        F.count("session_duration").alias("sessions"),
        F.count(F.lit(1)).alias("rows"))
    before = F.lag(F.struct("quarter", "users", "sessions")).over(Window.orderBy("quarter"))
    placed = per_q.withColumn("previous", before)
    if quarter is not None:
        current = placed.where(F.col("quarter") == quarter)
    else:
        current = placed.orderBy(F.desc("rows"), F.asc("quarter")).limit(1)
    known = current.select(
        "quarter", "users", "sessions", F.col("previous.quarter").alias("previous_quarter"),
        F.coalesce("previous.users", F.lit(0)).cast("long").alias("previous_users"),
        F.coalesce("previous.sessions", F.lit(0)).cast("long").alias("previous_sessions"))
    return known.select("*", (F.col("users") - F.col("previous_users")).alias("users_delta"),
                        (F.col("sessions") - F.col("previous_sessions")).alias("sessions_delta"))


def share(df: DataFrame, column: str) -> DataFrame:
    """Rows and percent of all non-null rows per value of ``column``."""
    agg = (df.where(F.col(column).isNotNull())
             .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))
    return agg.select(column, "rows", (F.col("rows") * F.lit(100.0) / over_all(F.sum("rows"))).alias("percent"))


def device_share(df: DataFrame) -> DataFrame:
    """Rows and percent of total per device type."""
    return share(df, "device_type")


def lead_source_share(df: DataFrame) -> DataFrame:
    """Rows and percent of total per lead source."""
    return share(df, "lead_source")


def top_countries_by_duration(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries (name column) with the longest mean session duration.

    A country with no duration has a null mean and sorts last.
    """
    agg = (df.where(F.col("country").isNotNull())
             .groupBy("country").agg(F.avg("session_duration").alias("avg_duration")))
    top = agg.orderBy(F.desc_nulls_last("avg_duration"), F.asc("country")).limit(k)
    return rank_rows(top, [F.desc_nulls_last("avg_duration"), F.asc("country")]) \
        .select("country", "avg_duration", F.col("position").cast("int"))


def country_quarter_traffic(df: DataFrame) -> DataFrame:
    """Distinct visitors, sessions and bounce share per country code and quarter."""
    v = _with_quarter(df).where(F.col("country_code").isNotNull())
    return v.groupBy("country_code", "quarter").agg(
        F.count_distinct("client_ip").alias("users"),
        F.count("session_duration").alias("sessions"),
        flag_mean("bounce_rate").alias("bounce_share"))
