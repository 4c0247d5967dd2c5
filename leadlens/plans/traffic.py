"""Traffic jobs over the visit table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import duckdb_sql as sql
from ..operators import audience, series, timing, traffic as ops
from ..session import work_path
from ..sources.sinks import write_table
from ..sources.tables import read_visits


def users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per country code, ranked."""
    return ops.users_by_country(read_visits(spark, data_dir))


def approx_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per country code."""
    return ops.approx_users_by_country(read_visits(spark, data_dir))


def busiest_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter with the most visit rows."""
    return ops.busiest_quarter(read_visits(spark, data_dir))


def weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors per week inside the busiest quarter."""
    return ops.weekly_users(read_visits(spark, data_dir))


def weekly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per week inside the busiest quarter."""
    return ops.weekly_sessions(read_visits(spark, data_dir))


def approx_weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors per week over the whole span."""
    return ops.approx_weekly_users(read_visits(spark, data_dir))


def bounce_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce share per device type."""
    return ops.bounce_by_device(read_visits(spark, data_dir))


def quarter_over_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest quarter's users and sessions against the previous observed quarter."""
    return ops.quarter_over_quarter(read_visits(spark, data_dir))


def device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and percent per device type."""
    return ops.device_share(read_visits(spark, data_dir))


def lead_source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and percent per lead source."""
    return ops.lead_source_share(read_visits(spark, data_dir))


def top_countries_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten countries with the longest mean session duration."""
    return ops.top_countries_by_duration(read_visits(spark, data_dir))


def country_quarter_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, sessions and bounce share per country code and quarter."""
    return ops.country_quarter_traffic(read_visits(spark, data_dir))


def rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active visitors per country over 1, 7 and 28 days, from stored daily summaries.

    Summaries lie in one folder per month.  Those of a new day are appended there
    without reading older visits, and a span of days reads its months alone.
    """
    path = work_path(spark, "rolling_visitors", uuid.uuid4().hex, "daily")
    daily = audience.daily_summaries(read_visits(spark, data_dir)).withColumn("month", F.trunc("day", "month"))
    write_table(daily.repartition("month"), path, partition_by=["month"])
    return audience.rolling_visitors(spark.read.schema("day date, country_code string, visitors binary, month date").parquet(path))


def traffic_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weeks in which a country's traffic moved to a new lasting level."""
    return series.traffic_breaks(series.weekly_rows(read_visits(spark, data_dir)))


def page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, failures and response times per page."""
    return timing.page_health(read_visits(spark, data_dir))


# Reference SQL (DuckDB over the tables as views) stating what each job returns.

USERS_BY_COUNTRY_SQL = """
WITH a AS (SELECT country_code, CAST(COUNT(DISTINCT client_ip) AS BIGINT) AS users FROM visits
           WHERE country_code IS NOT NULL GROUP BY 1)
SELECT country_code, users,
       CAST(ROW_NUMBER() OVER (ORDER BY users DESC, country_code) AS INTEGER) AS position,
       MAX(users) OVER () AS max_users
FROM a
"""

_QUARTER_COUNTS = f"""
SELECT {sql.quarter()} AS quarter, CAST(COUNT(*) AS BIGINT) AS rows
FROM ({sql.VISITS_WITH_DAY}) v WHERE visit_day IS NOT NULL GROUP BY 1
"""

BUSIEST_QUARTER_SQL = f"""
SELECT quarter, rows FROM ({_QUARTER_COUNTS}) q ORDER BY rows DESC, quarter LIMIT 1
"""

_BUSIEST_WEEKS = f"""
SELECT *, {sql.week_ending()} AS week_ending
FROM ({sql.VISITS_WITH_DAY}) v
WHERE visit_day IS NOT NULL AND {sql.quarter()} = (SELECT quarter FROM ({BUSIEST_QUARTER_SQL}) b)
"""

WEEKLY_USERS_SQL = f"""
SELECT week_ending, CAST(COUNT(DISTINCT client_ip) AS BIGINT) AS users FROM ({_BUSIEST_WEEKS}) w GROUP BY 1
"""

WEEKLY_SESSIONS_SQL = f"""
SELECT week_ending, CAST(COUNT(session_duration) AS BIGINT) AS sessions FROM ({_BUSIEST_WEEKS}) w GROUP BY 1
"""

BOUNCE_BY_DEVICE_SQL = """
SELECT device_type, CAST(COUNT(*) AS BIGINT) AS rows, AVG(CAST(bounce_rate AS DOUBLE)) AS bounce_share
FROM visits WHERE device_type IS NOT NULL GROUP BY 1
"""

QUARTER_OVER_QUARTER_SQL = f"""
WITH q AS (
  SELECT {sql.quarter()} AS quarter, CAST(COUNT(DISTINCT client_ip) AS BIGINT) AS users,
         CAST(COUNT(session_duration) AS BIGINT) AS sessions
  FROM ({sql.VISITS_WITH_DAY}) v WHERE visit_day IS NOT NULL GROUP BY 1),
cur AS (SELECT * FROM q WHERE quarter = (SELECT quarter FROM ({BUSIEST_QUARTER_SQL}) b)),
prev AS (SELECT * FROM q WHERE quarter < (SELECT quarter FROM cur) ORDER BY quarter DESC LIMIT 1)
SELECT cur.quarter, cur.users, cur.sessions, prev.quarter AS previous_quarter,
       CAST(COALESCE(prev.users, 0) AS BIGINT) AS previous_users,
       CAST(COALESCE(prev.sessions, 0) AS BIGINT) AS previous_sessions,
       CAST(cur.users - COALESCE(prev.users, 0) AS BIGINT) AS users_delta,
       CAST(cur.sessions - COALESCE(prev.sessions, 0) AS BIGINT) AS sessions_delta
FROM cur LEFT JOIN prev ON TRUE
"""


def _share_sql(col: str) -> str:
    return f"""
WITH a AS (SELECT {col}, CAST(COUNT(*) AS BIGINT) AS rows FROM visits WHERE {col} IS NOT NULL GROUP BY 1)
SELECT {col}, rows, rows * CAST(100 AS DOUBLE) / SUM(rows) OVER () AS percent FROM a
"""


DEVICE_SHARE_SQL = _share_sql("device_type")
LEAD_SOURCE_SHARE_SQL = _share_sql("lead_source")

TOP_COUNTRIES_BY_DURATION_SQL = """
WITH a AS (SELECT country, AVG(session_duration) AS avg_duration FROM visits
           WHERE country IS NOT NULL GROUP BY 1)
SELECT country, avg_duration,
       CAST(ROW_NUMBER() OVER (ORDER BY avg_duration DESC NULLS LAST, country) AS INTEGER) AS position
FROM a ORDER BY avg_duration DESC NULLS LAST, country LIMIT 10
"""

COUNTRY_QUARTER_TRAFFIC_SQL = f"""
SELECT country_code, {sql.quarter()} AS quarter, CAST(COUNT(DISTINCT client_ip) AS BIGINT) AS users,
       CAST(COUNT(session_duration) AS BIGINT) AS sessions, AVG(CAST(bounce_rate AS DOUBLE)) AS bounce_share
FROM ({sql.VISITS_WITH_DAY}) v
WHERE visit_day IS NOT NULL AND country_code IS NOT NULL
GROUP BY 1, 2
"""

PAGE_HEALTH_SQL = f"""
WITH v AS (SELECT DISTINCT visit_id, split_part(uri_stem, '?', 1) AS page, status_code,
                  CASE WHEN NOT {sql.is_nan("response_time")} THEN CAST(response_time AS DOUBLE) END AS seconds
           FROM visits WHERE uri_stem IS NOT NULL)
SELECT page, CAST(COUNT(*) AS BIGINT) AS visits,
       CASE WHEN COUNT(status_code) > 0 THEN COALESCE(COUNT_IF(status_code >= 400), 0) / COUNT(status_code) END AS error_share,
       quantile_cont(seconds, 0.5) AS response_p50, quantile_cont(seconds, 0.95) AS response_p95
FROM v GROUP BY page
"""
