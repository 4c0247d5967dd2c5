"""Streaming jobs: keep visit KPIs current as visit files arrive.

Each job watches the data folder for the visit table's files, processes
everything available, stops, and returns the latest complete result.  Run
again with the same checkpoint folder, a job resumes from its saved
progress.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from . import duckdb_sql as sql
from ..session import work_path
from ..sources.tables import read_visits
from ..streaming import kpis, weekly

# A pattern that only the visit table matches.  The file source accepts a
# pattern for a table that is one file and for one that is a folder of files.
VISITS_TABLE = "visits.parque[t]"


def run_conversion_kpi(spark: SparkSession, source: str, schema, checkpoint: str, sink: str,
                       file_glob: str | None = None) -> DataFrame:
    """Process all available visit files into the running conversion KPI."""
    stream = kpis.visit_stream(spark, source, schema, file_glob)
    q = kpis.start_complete(kpis.conversion_counts(stream), sink, checkpoint)
    q.awaitTermination()
    return kpis.conversion_kpi_from_counts(kpis.latest_result(spark, sink))


def run_monthly_revenue(spark: SparkSession, source: str, schema, checkpoint: str, sink: str,
                        file_glob: str | None = None) -> DataFrame:
    """Process all available visit files into running monthly revenue."""
    stream = kpis.visit_stream(spark, source, schema, file_glob)
    q = kpis.start_complete(kpis.monthly_revenue_running(stream), sink, checkpoint)
    q.awaitTermination()
    return kpis.monthly_revenue_from_running(kpis.latest_result(spark, sink))


def stream_conversion_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion KPI kept current while visit rows arrive."""
    base = work_path(spark, "streams", "conversion_kpi", uuid.uuid4().hex)
    schema = read_visits(spark, data_dir).schema
    return run_conversion_kpi(spark, f"{data_dir.rstrip('/')}/{VISITS_TABLE}", schema, f"{base}/checkpoint", f"{base}/sink")


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue kept current while visit rows arrive, each visit once."""
    base = work_path(spark, "streams", "monthly_revenue", uuid.uuid4().hex)
    schema = read_visits(spark, data_dir).schema
    return run_monthly_revenue(spark, f"{data_dir.rstrip('/')}/{VISITS_TABLE}", schema, f"{base}/checkpoint", f"{base}/sink")


def stream_weekly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly visitors and sessions kept current while visit rows arrive, late rows merged in and counted."""
    base = work_path(spark, "streams", "weekly_traffic", uuid.uuid4().hex)
    schema = read_visits(spark, data_dir).schema
    stream = kpis.visit_stream(spark, f"{data_dir.rstrip('/')}/{VISITS_TABLE}", schema, max_files_per_trigger=100)
    weekly.start_weekly_traffic(stream, base).awaitTermination()
    return weekly.weekly_traffic(spark, base)


# Reference SQL (DuckDB over the tables as views): the final result once every row has arrived.

STREAM_CONVERSION_KPI_SQL = """
WITH b AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS visits,
         CAST(COALESCE(COUNT_IF(conversion), 0) AS BIGINT) AS conversions
  FROM visits),
r AS (SELECT *, CASE WHEN visits = 0 THEN 0.0 ELSE conversions * CAST(100 AS DOUBLE) / visits END AS rate FROM b)
SELECT visits, conversions, rate, rate * CAST(0.9 AS DOUBLE) AS assumed_previous,
       rate - rate * CAST(0.9 AS DOUBLE) AS delta
FROM r
"""

STREAM_MONTHLY_REVENUE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM visits),
v AS (SELECT *, {sql.VISIT_DAY} AS visit_day FROM d)
SELECT strftime(visit_day, '%Y-%m') AS month, strftime(MIN(visit_day), '%b %Y') AS label,
       {sql.money_sum0()} AS revenue
FROM v WHERE visit_day IS NOT NULL GROUP BY 1
"""
