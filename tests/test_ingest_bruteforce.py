"""Typing the text delivery, against a plain-Python version of the same rules."""

import datetime as dt
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from leadlens.plans.ingest import ingest_visit_text
from leadlens.schema import VISITS_COLUMNS

_RANGES = {"tinyint": (-2**7, 2**7 - 1), "smallint": (-2**15, 2**15 - 1), "int": (-2**31, 2**31 - 1),
           "bigint": (-2**63, 2**63 - 1)}
_NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_INTEGER = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
_TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def _unquote(v):
    return v[1:-1] if len(v) >= 2 and v.startswith('"') and v.endswith('"') else v


def _type(raw, spark_type, keep_text):
    """(value, bad) for one cell by the delivery's rules."""
    if raw is None:
        return None, False
    if spark_type == "string" or keep_text:
        v = _unquote(raw)
        return (None if v in ("", "NA", "NaN") else v), False
    v = _unquote(raw.strip(" ")).strip(" ")
    if v in ("", "NA", "NaN"):
        return None, False
    if spark_type == "boolean":
        if v in ("True", "true", "1"):
            return True, False
        if v in ("False", "false", "0"):
            return False, False
        return None, True
    if spark_type in _RANGES:
        if not _INTEGER.match(v):
            return None, True
        n = int(v.split(".")[0])
        lo, hi = _RANGES[spark_type]
        return (n, False) if lo <= n <= hi else (None, True)
    if spark_type in ("float", "double"):
        if not _NUMBER.match(v):
            return None, True
        x = float(v)
        return (float(np.float32(x)) if spark_type == "float" else x), False
    if spark_type == "timestamp_ntz":
        if not _TS.match(v):
            return None, True
        try:
            return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S"), False
        except ValueError:
            return None, True
    raise AssertionError(spark_type)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_plain_python_rules(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    if not os.path.isdir(data):
        pytest.skip("no such tables")
    raw = pq.read_table(os.path.join(data, "visit_text.parquet")).to_pylist()
    got = {r["visit_id"]: r.asDict() for r in ingest_visit_text(spark, data).collect()}
    assert len(got) == len(raw)
    for row in raw:
        out = got[row["visit_id"]]
        bad = []
        for name, spark_type in VISITS_COLUMNS[1:]:
            value, is_bad = _type(row[name], spark_type, name in ("time", "date"))
            if is_bad:
                bad.append(name)
            have = out[name]
            if isinstance(value, float) and isinstance(have, float) and np.isnan(value):
                assert np.isnan(have), (row["visit_id"], name)
            else:
                assert have == value, (row["visit_id"], name, row[name], have, value)
        assert out["bad_columns"] == bad, row["visit_id"]
        assert out["import_note"] == row["import_note"]
