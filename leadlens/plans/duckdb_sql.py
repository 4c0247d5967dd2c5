"""Shared fragments of the reference SQL that states what the jobs return.

The reference SQL runs in DuckDB over the same tables registered as views
under their names; the tests compare each job with its SQL.  Money is summed
as an exact decimal and turned into a double through its text, as the jobs
do, so both sides agree to the last bit.
"""

from __future__ import annotations

# Visit day: day-first d/M/yyyy or ISO yyyy-MM-dd after trimming, an optional
# time of day ignored, impossible days null.
_SHAPE = r"'^(\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{2}-\d{2})(?: \d{1,2}:\d{2}(?::\d{2})?)?$'"
_HEAD = f"regexp_extract(trim(\"date\"), {_SHAPE}, 1)"
VISIT_DAY = (f"CAST(CASE WHEN {_HEAD} LIKE '%/%' THEN try_strptime({_HEAD}, '%d/%m/%Y') "
             f"WHEN {_HEAD} <> '' THEN try_strptime({_HEAD}, '%Y-%m-%d') END AS DATE)")

# Visits with the parsed visit day.
VISITS_WITH_DAY = f"SELECT *, {VISIT_DAY} AS visit_day FROM visits"


def money_sum(col: str = "revenue_impact") -> str:
    """Exact money sum as a double, null when nothing is summed."""
    return f"CAST(CAST(SUM(CAST({col} AS DECIMAL(28,6))) AS VARCHAR) AS DOUBLE)"


def money_sum0(col: str = "revenue_impact") -> str:
    """Exact money sum as a double, 0 when nothing is summed."""
    return f"COALESCE({money_sum(col)}, 0.0)"


def quarter(day: str = "visit_day") -> str:
    return f"(CAST(year({day}) AS VARCHAR) || 'Q' || CAST(quarter({day}) AS VARCHAR))"


def week_ending(day: str = "visit_day") -> str:
    return f"CAST({day} + CAST((7 - dayofweek({day})) % 7 AS INTEGER) AS DATE)"


def is_nan(col: str) -> str:
    """NaN test that does not trust column statistics (parquet min/max leave NaN out)."""
    return f"(CAST({col} AS VARCHAR) IN ('nan', '-nan'))"


def present(col: str, is_float: bool = False) -> str:
    return f"({col} IS NOT NULL AND NOT {is_nan(col)})" if is_float else f"{col} IS NOT NULL"


# Every lead-model input present (NaN counts as missing).
LEAD_INPUTS_PRESENT = " AND ".join(
    [present(c) for c in ["session_duration", "pages_per_visit", "bounce_rate", "feedback_rating",
                          "sales_rep", "lead_source", "device_type", "customer_type", "funnel_stage"]]
    + [present("ai_success_rate", True), present("time_to_convert", True)])
