"""Ingest and export jobs: typing the text delivery, dedupe, validation, CSV.

Each job writes its tables to a fresh folder under the shared work folder
and returns them read back, so what a caller sees is what was stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import duckdb_sql as sql
from ..operators.quality import add_new_visits, dedupe_visits as dedupe, split_by_rules
from ..session import work_path
from ..sources.sinks import export_csv, read_csv_text, read_typed_csv, write_table
from ..sources.tables import read_visit_text, read_visits
from ..sources.text_delivery import coerce_numeric as coerce, type_text_columns


def _run_folder(spark: SparkSession, job: str) -> str:
    return work_path(spark, job, uuid.uuid4().hex)


def ingest_visit_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the text delivery by column name; rows with unparseable values are
    also written to a quarantine table with the names of the bad columns."""
    typed = type_text_columns(read_visit_text(spark, data_dir))
    base = _run_folder(spark, "ingest_visit_text")
    write_table(typed, f"{base}/typed")
    stored = spark.read.parquet(f"{base}/typed")
    write_table(stored.where(F.size("bad_columns") > 0), f"{base}/quarantine")
    return stored


def load_delivery(spark: SparkSession, visits: DataFrame, csv_path: str) -> tuple[DataFrame, DataFrame]:
    """Load CSV files into the visit table: (updated visits, quarantined rows), both stored.

    The files are typed by header name.  Visits already held keep their row,
    new ones are added once.  Delivered rows with values that don't parse are
    also stored apart with the names of the bad columns.
    """
    base = _run_folder(spark, "load_delivery")
    write_table(read_typed_csv(spark, csv_path, multi_line=True), f"{base}/typed")
    typed = spark.read.parquet(f"{base}/typed")
    write_table(typed.where(F.size("bad_columns") > 0), f"{base}/quarantine")
    write_table(add_new_visits(visits, typed), f"{base}/visits")
    return spark.read.parquet(f"{base}/visits"), spark.read.parquet(f"{base}/quarantine")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, bounce flag and rating of the text delivery as doubles."""
    text = read_visit_text(spark, data_dir).select("visit_id", "conversion", "bounce_rate", "feedback_rating")
    return coerce(text, {"conversion": "conversion_num", "bounce_rate": "bounce_num",
                         "feedback_rating": "rating_num"})


def dedupe_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with re-delivered copies removed, written as a table."""
    path = f"{_run_folder(spark, 'dedupe_visits')}/visits"
    write_table(dedupe(read_visits(spark, data_dir)), path)
    return spark.read.parquet(path)


def validate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits breaking a value rule with the rules they break; clean rows and
    quarantined rows are written as two tables."""
    visits = read_visits(spark, data_dir)
    clean, quarantined = split_by_rules(visits)
    base = _run_folder(spark, "validate_visits")
    write_table(clean, f"{base}/clean")
    write_table(quarantined, f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select("visit_id", "broken")


def export_visits_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole visit table as UTF-8 CSV with a header, read back as text."""
    visits = read_visits(spark, data_dir)
    path = f"{_run_folder(spark, 'export_visits_csv')}/csv"
    export_csv(visits, path)
    return read_csv_text(spark, path, visits.columns)


# Reference SQL (DuckDB over the tables as views) stating what each job returns.

DEDUPE_VISITS_SQL = "SELECT DISTINCT * FROM visits"

VALIDATE_VISITS_SQL = f"""
WITH c AS (
  SELECT visit_id, list_filter([
      CASE WHEN feedback_rating IS NOT NULL AND NOT (feedback_rating BETWEEN 1 AND 5) THEN 'rating' END,
      CASE WHEN session_duration IS NOT NULL AND session_duration < 0 THEN 'duration' END,
      CASE WHEN pages_per_visit IS NOT NULL AND pages_per_visit < 1 THEN 'pages' END,
      CASE WHEN ai_success_rate IS NOT NULL AND NOT {sql.is_nan("ai_success_rate")}
                AND NOT (ai_success_rate BETWEEN 0 AND 1) THEN 'success' END,
      CASE WHEN "date" IS NOT NULL AND {sql.VISIT_DAY} IS NULL THEN 'date' END], lambda x: x IS NOT NULL) AS broken
  FROM visits)
SELECT visit_id, broken FROM c WHERE len(broken) > 0
"""


def _coerce(col: str) -> str:
    t = f"trim(CASE WHEN regexp_matches(trim({col}), '^\"[\\s\\S]*\"$') AND length(trim({col})) >= 2 " \
        f"THEN substr(trim({col}), 2, length(trim({col})) - 2) ELSE trim({col}) END)"
    return (f"CASE WHEN {t} IN ('True', 'true') THEN 1.0 WHEN {t} IN ('False', 'false') THEN 0.0 "
            f"WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


COERCE_NUMERIC_SQL = (f"SELECT visit_id, CAST({_coerce('conversion')} AS DOUBLE) AS conversion_num, "
                      f"CAST({_coerce('bounce_rate')} AS DOUBLE) AS bounce_num, "
                      f"CAST({_coerce('feedback_rating')} AS DOUBLE) AS rating_num FROM visit_text")
