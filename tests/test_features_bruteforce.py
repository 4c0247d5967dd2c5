"""Indicator layouts against a plain-Python version on the real tables."""

import math
import os

import pyarrow.parquet as pq
import pytest

from leadlens.plans.features import align_features, one_hot
from leadlens.schema import LABEL, LEAD_CATEGORICAL, LEAD_INPUTS, LEAD_NUMERIC


def _present(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def _levels(rows):
    return {c: sorted({r[c] for r in rows if r[c] is not None}, key=lambda s: s.encode("utf-8"))
            for c in LEAD_CATEGORICAL}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_hot_matches_plain_python(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    visits = pq.read_table(os.path.join(data, "visits.parquet")).to_pylist()
    levels = _levels(visits)
    got = sorted((r.visit_id, tuple(r.ones)) for r in one_hot(spark, data).collect())
    want = sorted((r["visit_id"], tuple(f"{c}_{r[c]}" for c in LEAD_CATEGORICAL
                                         if r[c] is not None and r[c] != levels[c][0])) for r in visits)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_align_features_matches_plain_python(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    visits = pq.read_table(os.path.join(data, "visits.parquet")).to_pylist()
    batch = pq.read_table(os.path.join(data, "lead_batch.parquet")).to_pylist()
    trained = [r for r in visits if all(_present(r[c]) for c in [LABEL, *LEAD_INPUTS])]
    levels = _levels(trained)
    want = []
    for r in batch:
        if not all(_present(r[c]) for c in LEAD_INPUTS):
            continue
        nums = [float(r[c]) for c in LEAD_NUMERIC]
        ind = [1.0 if r[c] == lvl else 0.0 for c in LEAD_CATEGORICAL for lvl in levels[c][1:]]
        want.append((r["visit_id"], tuple(nums + ind)))
    got = [(r.visit_id, tuple(r.features)) for r in align_features(spark, data).collect()]
    assert sorted(got) == sorted(want)
