"""Feature-preparation jobs of the lead model, each exposing one step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import duckdb_sql as sql
from ..functions.nulls import all_present
from ..model.features import feature_array, fit_layout, set_indicators, standardize as scale
from ..model.forest import labelled_rows
from ..model.split import assign_split, class_weights as weights
from ..operators.drift import input_drift
from ..schema import LABEL, LEAD_CATEGORICAL, LEAD_INPUTS, LEAD_NUMERIC
from ..sources.tables import read_lead_batch, read_visits


def lead_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the new leads differ from the visits, per lead-model input."""
    numbers = [c for c in LEAD_NUMERIC if c != "bounce_rate"]
    return input_drift(read_visits(spark, data_dir), read_lead_batch(spark, data_dir), numbers, ["bounce_rate"], LEAD_CATEGORICAL)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the category indicators set for each visit (levels from all visits)."""
    return set_indicators(read_visits(spark, data_dir), LEAD_CATEGORICAL).select("visit_id", "ones")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised numeric inputs of the labelled complete visits."""
    rows = labelled_rows(read_visits(spark, data_dir), LEAD_INPUTS)
    layout = fit_layout(rows, LEAD_NUMERIC, [], scale=True)
    return scale(rows, layout).select("visit_id", *[f"z_{c}" for c in LEAD_NUMERIC])


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """New leads laid out in the trained feature order (raw numerics, then indicators)."""
    rows = labelled_rows(read_visits(spark, data_dir), LEAD_INPUTS)
    layout = fit_layout(rows, LEAD_NUMERIC, LEAD_CATEGORICAL, scale=False)
    batch = read_lead_batch(spark, data_dir)
    complete = batch.where(all_present(batch, LEAD_INPUTS))
    return feature_array(complete, layout).select("visit_id", "features")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 stratified, repeatable train/test split of the labelled complete visits."""
    rows = labelled_rows(read_visits(spark, data_dir), LEAD_INPUTS)
    return assign_split(rows.select("visit_id", LABEL), (("test", 0.2),), "train") \
        .select("visit_id", LABEL, "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancing weight per conversion class over the labelled complete visits."""
    return weights(labelled_rows(read_visits(spark, data_dir), LEAD_INPUTS))


# Reference SQL (DuckDB over the tables as views) stating what each job returns.

_LABELLED = f"SELECT * FROM visits WHERE conversion IS NOT NULL AND {sql.LEAD_INPUTS_PRESENT}"

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT conversion, CAST(COUNT(*) AS BIGINT) AS rows FROM ({_LABELLED}) l GROUP BY 1)
SELECT conversion, rows, CAST(SUM(rows) OVER () AS DOUBLE) / (COUNT(*) OVER () * rows) AS weight FROM c
"""

STANDARDIZE_SQL = (
    f"WITH l AS ({_LABELLED}), s AS (SELECT "
    + ", ".join(f"AVG(CAST({c} AS DOUBLE)) AS m_{c}, STDDEV_POP(CAST({c} AS DOUBLE)) AS s_{c}"
                for c in LEAD_NUMERIC)
    + " FROM l) SELECT visit_id, "
    + ", ".join(f"(CAST({c} AS DOUBLE) - m_{c}) / CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1 ELSE s_{c} END "
                f"AS z_{c}" for c in LEAD_NUMERIC)
    + " FROM l, s")


def _drift_sql(column: str) -> str:
    number = column in LEAD_NUMERIC and column != "bounce_rate"
    kind = "DOUBLE" if number else "VARCHAR"
    value = f"CASE WHEN NOT {sql.is_nan(column)} THEN CAST({column} AS {kind}) END"
    gap = "SUM(v) OVER o / MAX(nv) OVER () - SUM(b) OVER o / MAX(nb) OVER ()" if number else "v / nv - b / nb"
    unseen = "NULL" if column in LEAD_NUMERIC else "(SELECT COALESCE(SUM(b), 0) FROM c WHERE v = 0)"
    return f"""
SELECT * FROM (
  WITH x AS (SELECT {value} AS x, 1.0::DOUBLE AS v, 0.0::DOUBLE AS b FROM visits
             UNION ALL SELECT {value}, 0.0, 1.0 FROM lead_batch),
  c AS (SELECT x, SUM(v) AS v, SUM(b) AS b, SUM(SUM(v)) OVER () AS nv, SUM(SUM(b)) OVER () AS nb
        FROM x WHERE x IS NOT NULL GROUP BY x),
  g AS (SELECT ABS({gap}) AS gap FROM c WINDOW o AS (ORDER BY x))
  SELECT '{column}' AS input, (SELECT SUM(v) FILTER (x IS NULL) / SUM(v) FROM x) AS visits_missing,
         (SELECT SUM(b) FILTER (x IS NULL) / SUM(b) FROM x) AS batch_missing,
         (SELECT {"MAX(gap)" if number else "SUM(gap) / 2"} FROM g) AS drift, CAST({unseen} AS BIGINT) AS unseen_rows)"""


LEAD_BATCH_DRIFT_SQL = "SELECT input, COALESCE(visits_missing, 0) AS visits_missing, COALESCE(batch_missing, 0) AS batch_missing, " \
    f"drift, unseen_rows FROM ({' UNION ALL '.join(map(_drift_sql, LEAD_INPUTS))})"
