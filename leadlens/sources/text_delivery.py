"""Typing a text delivery of visits by column name.

Each column is typed by its name, never by its position, so a delivery with
reordered or extra columns types the same way; columns outside the type map
pass through unchanged.  All work is column expressions, so typing runs in
one narrow stage with whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import VISITS_COLUMNS

# Tokens that mean "no value" in a text delivery (exact case).
MISSING_TOKENS = ["", "NA", "NaN"]
# Boolean spellings.
TRUE_TOKENS = ["True", "true", "1"]
FALSE_TOKENS = ["False", "false", "0"]

# A decimal number with an optional exponent.
NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer, optionally written with a zero fraction such as 4.0.
INTEGER_SHAPE = r"^[+-]?[0-9]+(\.0*)?\z"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_FLOAT_TYPES = {"float", "double"}


def unquote(c: Column) -> Column:
    """Remove one enclosing pair of double quotes."""
    return F.when(c.rlike(r'^"[\s\S]*"\z') & (F.length(c) >= 2),
                  F.substr(c, F.lit(2), F.length(c) - 2)
                  ).otherwise(c)


def clean_token(raw: Column, trim: bool) -> Column:
    """Trim (for typed columns), unquote, and null the missing tokens."""
    v = F.trim(raw) if trim else raw
    v = unquote(v)
    if trim:
        v = F.trim(v)
    return F.when(~v.isin(MISSING_TOKENS), v)


def typed_value(text: Column, spark_type: str) -> Column:
    """The cleaned text typed as ``spark_type``; null where it does not parse."""
    if spark_type == "string":
        return text
    if spark_type == "boolean":
        return (F.when(text.isin(TRUE_TOKENS), F.lit(True))
                 .when(text.isin(FALSE_TOKENS), F.lit(False)))
    if spark_type in _INTEGER_TYPES:
        whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
        return F.when(text.rlike(INTEGER_SHAPE), whole.try_cast(spark_type))
    if spark_type in _FLOAT_TYPES:
        return F.when(text.rlike(NUMBER_SHAPE), text.try_cast(spark_type))
    if spark_type == "timestamp_ntz":
        return F.when(text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))
    if spark_type == "date":
        return text.try_cast("date")
    raise ValueError(f"no text typing rule for {spark_type}")


def type_text_columns(df: DataFrame, type_map=VISITS_COLUMNS, keep_text=("time", "date"),
                      bad_col: str = "bad_columns") -> DataFrame:
    """Type every mapped text column by name and list the values that do not parse.

    Columns named in ``keep_text`` and string columns stay text (unquoted,
    missing tokens nulled).  ``bad_col`` lists, in type-map order, the columns
    whose non-missing value failed to parse; such a value becomes null.
    Columns that already carry a non-text type, and columns outside the map,
    pass through unchanged.
    """
    typed: dict[str, Column] = {}
    bad: list[Column] = []
    for name, spark_type in type_map:
        if name not in df.columns or df.schema[name].dataType.simpleString() != "string":
            continue
        target = "string" if name in keep_text else spark_type
        text = clean_token(F.col(name), trim=target != "string")
        value = typed_value(text, target)
        typed[name] = value
        if target != "string":
            bad.append(F.when(text.isNotNull() & value.isNull(), F.lit(name)))
    bad_expr = F.array_compact(F.array(*bad)) if bad else F.array().cast("array<string>")
    out = [typed[c].alias(c) if c in typed else F.col(c) for c in df.columns]
    return df.select(*out, bad_expr.alias(bad_col))


def coerce_numeric(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Text to doubles: booleans as 1/0, decimal numbers as their value, else null.

    ``columns`` maps each input column to its output name.  Text is trimmed of
    spaces and one enclosing pair of double quotes first; nothing raises.
    """
    exprs = []
    for src, dst in columns.items():
        t = F.trim(unquote(F.trim(F.col(src))))
        exprs.append(F.when(t.isin(TRUE_TOKENS[:2]), F.lit(1.0))
                      .when(t.isin(FALSE_TOKENS[:2]), F.lit(0.0))
                      .when(t.rlike(NUMBER_SHAPE), t.try_cast("double"))
                      .alias(dst))
    return df.select(*[c for c in df.columns if c not in columns], *exprs)
