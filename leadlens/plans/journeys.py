"""Jobs on what visitors do over time: sessions, attribution, paths to a conversion, retention."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from . import duckdb_sql as sql
from ..operators import journeys as ops
from ..session import work_path
from ..sources.sinks import write_table
from ..sources.tables import read_visits


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each visitor's sessions start and end, and whether they convert."""
    return ops.visitor_sessions(read_visits(spark, data_dir))


def deal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deal with the visit that gets the credit; deals and revenue per channel are stored beside it."""
    base = work_path(spark, "deal_attribution", uuid.uuid4().hex)
    write_table(ops.deal_attribution(read_visits(spark, data_dir)), f"{base}/deals")
    deals = spark.read.parquet(f"{base}/deals")
    write_table(ops.channel_credit(deals), f"{base}/channels")
    return deals


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page paths most often taken on the way to a conversion."""
    path = work_path(spark, "conversion_paths", uuid.uuid4().hex, "journeys")
    write_table(ops.journeys(read_visits(spark, data_dir)), path)
    return ops.conversion_paths(spark.read.parquet(path))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors come back in the months after their first visit."""
    return ops.visitor_retention(read_visits(spark, data_dir))


# Reference SQL (DuckDB over the tables as views) stating what each job returns.

_ONCE = """once AS (SELECT DISTINCT visit_id, client_ip, "timestamp", uri_stem, conversion, lead_source, revenue_impact FROM visits)"""

VISITOR_SESSIONS_SQL = f"""
WITH {_ONCE},
v AS (SELECT * FROM once WHERE client_ip IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM v WINDOW w AS (PARTITION BY client_ip ORDER BY "timestamp", visit_id)),
s AS (SELECT *, SUM(starts) OVER (PARTITION BY client_ip ORDER BY "timestamp", visit_id) AS session FROM g)
SELECT client_ip, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end, CAST(COUNT(*) AS BIGINT) AS visits,
       list(uri_stem ORDER BY "timestamp", visit_id)[1] AS entry_page, list(uri_stem ORDER BY "timestamp", visit_id)[-1] AS exit_page,
       COALESCE(bool_or(conversion), false) AS converted
FROM s GROUP BY client_ip, session
"""

DEAL_ATTRIBUTION_SQL = f"""
WITH {_ONCE},
latest AS (SELECT client_ip, "timestamp", MAX(visit_id) AS visit_id, arg_max(struct_pack(c := lead_source), visit_id).c AS lead_source
           FROM once WHERE client_ip IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT d.visit_id, d.revenue_impact, s.visit_id AS source_visit_id, s."timestamp" AS source_timestamp, s.lead_source AS source_channel
FROM (SELECT * FROM once WHERE conversion) d ASOF LEFT JOIN latest s ON d.client_ip = s.client_ip AND d."timestamp" > s."timestamp"
"""

VISITOR_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT client_ip, date_trunc('month', visit_day) AS m FROM ({sql.VISITS_WITH_DAY})
           WHERE client_ip IS NOT NULL AND visit_day IS NOT NULL),
c AS (SELECT client_ip, m, MIN(m) OVER (PARTITION BY client_ip) AS cohort FROM v),
n AS (SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since, COUNT(*) AS users FROM c GROUP BY 1, 2)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since, MAX(users) FILTER (months_since = 0) OVER (PARTITION BY cohort) AS cohort_users,
       users, users / MAX(users) FILTER (months_since = 0) OVER (PARTITION BY cohort) AS share
FROM n
"""

CONVERSION_PATHS_SQL = f"""
WITH {_ONCE},
v AS (SELECT client_ip, "timestamp", visit_id, split_part(uri_stem, '?', 1) AS page, COALESCE(conversion, false) AS deal FROM once
      WHERE client_ip IS NOT NULL AND "timestamp" IS NOT NULL AND uri_stem IS NOT NULL),
n AS (SELECT *, COALESCE(SUM(deal::INT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey,
             row_number() OVER w AS place, SUM(deal::INT) OVER (PARTITION BY client_ip) AS deals
      FROM v WINDOW w AS (PARTITION BY client_ip ORDER BY "timestamp", visit_id)),
j AS (SELECT client_ip, journey, place, page FROM n WHERE journey < deals),
t AS (SELECT COUNT(*) AS total FROM (SELECT DISTINCT client_ip, journey FROM j)),
p AS (SELECT DISTINCT a.client_ip, a.journey, a.page || ' > ' || b.page AS path
      FROM j a JOIN j b ON a.client_ip = b.client_ip AND a.journey = b.journey AND a.place < b.place
      UNION ALL
      SELECT DISTINCT a.client_ip, a.journey, a.page || ' > ' || b.page || ' > ' || c.page
      FROM j a JOIN j b ON a.client_ip = b.client_ip AND a.journey = b.journey AND a.place < b.place
      JOIN j c ON b.client_ip = c.client_ip AND b.journey = c.journey AND b.place < c.place)
SELECT path, COUNT(*) AS journeys, COUNT(*) / MAX(total) AS share FROM p, t GROUP BY path HAVING 200 * COUNT(*) >= MAX(total)
"""
