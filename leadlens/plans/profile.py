"""Profiling jobs over the visit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import duckdb_sql as sql
from ..operators import profile as ops
from ..schema import VISITS_COLUMNS
from ..sources.tables import read_visits


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and missing cells."""
    return ops.dataset_overview(read_visits(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier row over all columns."""
    return ops.duplicate_rows(read_visits(spark, data_dir))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, most first."""
    return ops.missing_by_column(read_visits(spark, data_dir))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of the visit table."""
    return ops.numeric_columns(read_visits(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max per numeric column."""
    return ops.describe_numeric(read_visits(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric with sketched quartiles."""
    return ops.describe_numeric(read_visits(spark, data_dir), approx=True)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric columns."""
    return ops.correlation_matrix(read_visits(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-duration histogram per conversion class."""
    return ops.duration_histogram(read_visits(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures for revenue and session duration."""
    return ops.box_stats(read_visits(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with a session duration outside the box-plot fences."""
    return ops.outlier_rows(read_visits(spark, data_dir))


def top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten industries with the most leads."""
    return ops.top_industries(read_visits(spark, data_dir))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe table with the table-level totals."""
    return ops.summary_report(read_visits(spark, data_dir))


# Reference SQL (DuckDB over the tables as views) stating what each job returns.

_FLOATS = {name for name, t in VISITS_COLUMNS if t in ("float", "double")}
_NUMERIC = [name for name, t in VISITS_COLUMNS
            if t in ("tinyint", "smallint", "int", "bigint", "float", "double") and name != "visit_id"]


def _missing(col: str) -> str:
    q = f'"{col}"'
    return f"({q} IS NULL OR {sql.is_nan(q)})" if col in _FLOATS else f"{q} IS NULL"


def _value(col: str) -> str:
    q = f'"{col}"'
    return f"CASE WHEN NOT {sql.is_nan(q)} THEN CAST({q} AS DOUBLE) END" if col in _FLOATS else f"CAST({q} AS DOUBLE)"


DATASET_OVERVIEW_SQL = (
    "SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(" + str(len(VISITS_COLUMNS)) + " AS INTEGER) AS columns, "
    "CAST(" + " + ".join(f"COALESCE(COUNT_IF({_missing(c)}), 0)" for c, _ in VISITS_COLUMNS)
    + " AS BIGINT) AS missing_cells FROM visits")

DUPLICATE_ROWS_SQL = """
WITH t AS (SELECT CAST(COUNT(*) AS BIGINT) AS rows FROM visits),
d AS (SELECT CAST(COUNT(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT * FROM visits) x)
SELECT rows, distinct_rows, rows - distinct_rows AS duplicate_rows FROM t, d
"""

MISSING_BY_COLUMN_SQL = (
    "WITH m AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", CAST(COALESCE(COUNT_IF({_missing(c)}), 0) AS BIGINT) AS missing FROM visits"
        for c, _ in VISITS_COLUMNS)
    + ") SELECT \"column\", missing, CAST(ROW_NUMBER() OVER (ORDER BY missing DESC, \"column\") AS INTEGER) "
    "AS position FROM m WHERE missing > 0")


def _describe_one(col: str, expr: str, source: str) -> str:
    return (f"SELECT '{col}' AS \"column\", CAST(COUNT(x) AS BIGINT) AS n, AVG(x) AS mean, "
            f"CASE WHEN COUNT(x) >= 2 THEN STDDEV_SAMP(x) END AS std, MIN(x) AS min, "
            f"quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, "
            f"MAX(x) AS max FROM (SELECT {expr} AS x FROM {source}) s")


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(_describe_one(c, _value(c), "visits") for c in _NUMERIC)

_CORR_CELLS = []
for _a in _NUMERIC:
    for _b in _NUMERIC:
        if _a == _b:
            _CORR_CELLS.append(
                f"SELECT '{_a}' AS col_a, '{_b}' AS col_b, CASE WHEN COUNT(a) >= 2 AND VAR_POP(a) > 0 "
                f"THEN CAST(1.0 AS DOUBLE) END AS corr FROM (SELECT {_value(_a)} AS a FROM visits) s")
        else:
            _CORR_CELLS.append(
                f"SELECT '{_a}' AS col_a, '{_b}' AS col_b, CASE WHEN REGR_SXX(b, a) * REGR_SYY(b, a) > 0 "
                f"THEN REGR_SXY(b, a) / SQRT(REGR_SXX(b, a) * REGR_SYY(b, a)) END AS corr "
                f"FROM (SELECT {_value(_a)} AS a, {_value(_b)} AS b FROM visits) s")
CORRELATION_MATRIX_SQL = " UNION ALL ".join(_CORR_CELLS)

DURATION_HISTOGRAM_SQL = """
WITH u AS (SELECT conversion, CAST(session_duration AS DOUBLE) AS x FROM visits
           WHERE session_duration IS NOT NULL AND conversion IS NOT NULL),
e AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM u),
b AS (SELECT conversion, CASE WHEN hi = lo THEN 1
             ELSE LEAST(CAST(floor((x - lo) * 30 / (hi - lo)) AS INTEGER) + 1, 30) END AS bin, lo, hi
      FROM u, e)
SELECT conversion, bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low, lo + bin * (hi - lo) / 30 AS bin_high,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM b GROUP BY conversion, bin, lo, hi
"""


def _box_one(col: str) -> str:
    return f"""
SELECT '{col}' AS "column", CAST(COUNT(x) AS BIGINT) AS n, q1, median, q3, lf AS lower_fence, uf AS upper_fence,
       MIN(CASE WHEN x >= lf THEN x END) AS lower_whisker, MAX(CASE WHEN x <= uf THEN x END) AS upper_whisker,
       CAST(COUNT_IF(x < lf OR x > uf) AS BIGINT) AS outliers
FROM (SELECT {_value(col)} AS x FROM visits) s,
     (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM (
        SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
        FROM (SELECT {_value(col)} AS x FROM visits) t) q) f
WHERE x IS NOT NULL
GROUP BY q1, median, q3, lf, uf
"""


BOX_STATS_SQL = _box_one("revenue_impact") + " UNION ALL " + _box_one("session_duration")

OUTLIER_ROWS_SQL = """
WITH q AS (SELECT quantile_cont(session_duration, 0.25) AS q1, quantile_cont(session_duration, 0.75) AS q3
           FROM visits),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT visit_id, session_duration, CASE WHEN session_duration < lf THEN 'low' ELSE 'high' END AS side
FROM visits, f WHERE session_duration < lf OR session_duration > uf
"""

TOP_INDUSTRIES_SQL = """
WITH a AS (SELECT industry, CAST(COUNT(*) AS BIGINT) AS rows FROM visits WHERE industry IS NOT NULL GROUP BY 1)
SELECT industry, rows, CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, industry) AS INTEGER) AS position
FROM a ORDER BY rows DESC, industry LIMIT 10
"""

SUMMARY_REPORT_SQL = (
    "WITH d AS (" + " UNION ALL ".join(
        [_describe_one(c, _value(c), "visits") for c in _NUMERIC]
        + [_describe_one("visit_day", "CAST(date_diff('day', DATE '1970-01-01', "
                                      + sql.VISIT_DAY + ") AS DOUBLE)", "visits")])
    + "), o AS (" + DATASET_OVERVIEW_SQL + ") SELECT d.*, o.rows AS table_rows, o.columns AS table_columns, "
    "o.missing_cells FROM d, o")
