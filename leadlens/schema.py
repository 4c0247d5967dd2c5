"""The visits data model: column types, model inputs and column groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (ByteType, DoubleType, FloatType, IntegerType, LongType,
                               NumericType, ShortType)

# Columns of the typed visit table, in table order, with their Spark types.
VISITS_COLUMNS: list[tuple[str, str]] = [
    ("visit_id", "bigint"),
    ("time", "string"),
    ("date", "string"),
    ("timestamp", "timestamp_ntz"),
    ("client_ip", "string"),
    ("country", "string"),
    ("country_code", "string"),
    ("method", "string"),
    ("uri_stem", "string"),
    ("status_code", "smallint"),
    ("user_agent", "string"),
    ("response_time", "float"),
    ("bytes_transferred", "int"),
    ("device_type", "string"),
    ("os", "string"),
    ("screen_resolution", "string"),
    ("browser_version", "string"),
    ("network_type", "string"),
    ("sales_rep", "string"),
    ("product", "string"),
    ("cost", "double"),
    ("deal_size", "string"),
    ("revenue_impact", "double"),
    ("customer_lifetime_value", "double"),
    ("time_to_convert", "float"),
    ("job_type", "string"),
    ("is_job_submission", "boolean"),
    ("is_demo_request", "boolean"),
    ("is_assistant_request", "boolean"),
    ("is_contact", "boolean"),
    ("conversion", "boolean"),
    ("bounce_rate", "boolean"),
    ("data_complete", "boolean"),
    ("customer_type", "string"),
    ("industry", "string"),
    ("company_size", "string"),
    ("age_group", "string"),
    ("preferred_contact_method", "string"),
    ("session_duration", "int"),
    ("pages_per_visit", "smallint"),
    ("lead_source", "string"),
    ("funnel_stage", "string"),
    ("ai_interaction_depth", "float"),
    ("ai_success_rate", "float"),
    ("ai_query_type", "string"),
    ("feedback_rating", "tinyint"),
]
VISITS_TYPES = dict(VISITS_COLUMNS)
VISITS_NAMES = [name for name, _ in VISITS_COLUMNS]

KEY = "visit_id"
LABEL = "conversion"

# Lead model inputs: six numerics (standardised) and five categories (one-hot).
LEAD_NUMERIC = ["session_duration", "pages_per_visit", "ai_success_rate", "bounce_rate",
                "feedback_rating", "time_to_convert"]
LEAD_CATEGORICAL = ["sales_rep", "lead_source", "device_type", "customer_type", "funnel_stage"]
LEAD_INPUTS = LEAD_NUMERIC + LEAD_CATEGORICAL

# Engagement model inputs, used unscaled.
ENGAGEMENT_INPUTS = ["session_duration", "pages_per_visit", "ai_success_rate", "bounce_rate",
                     "feedback_rating"]

_NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)


def numeric_fields(df: DataFrame) -> list[tuple[int, str, str]]:
    """(1-based position, name, Spark type name) of each numeric column.

    Booleans, strings, dates and timestamps are not numeric.
    """
    out = []
    for pos, field in enumerate(df.schema.fields, start=1):
        if isinstance(field.dataType, NumericType) and isinstance(field.dataType, _NUMERIC_TYPES):
            out.append((pos, field.name, field.dataType.simpleString()))
    return out


def profiled_numeric_columns(df: DataFrame, key: str = KEY) -> list[str]:
    """Numeric columns that profiling describes: every numeric column but the key."""
    return [name for _, name, _ in numeric_fields(df) if name != key]


def require_columns(df: DataFrame, columns, what: str = "operator") -> None:
    """Raise ``ValueError`` naming every listed column the table lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs column(s) {', '.join(missing)}, absent from the input")
