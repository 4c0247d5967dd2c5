"""Exact quantiles against numpy on long columns, hot values and infinities included."""

import numpy as np
import pandas as pd
import pytest

from leadlens.operators.ranking import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("seed", [1, 2])
def test_long_columns(spark, seed):
    rng = np.random.default_rng(seed)
    n = 150_000
    columns = {
        "spread": rng.normal(size=n) * 1e6,
        "tied": np.round(rng.exponential(3, n)),
        "hot": np.where(rng.random(n) < 0.4, 7.25, rng.normal(size=n)),
        "constant": np.full(n, 3.0),
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).repartition(5)
    got = {(r.column, r.prob): r.value for r in exact_quantiles(df, list(columns), PROBS).collect()}
    assert got == {(c, p): pytest.approx(np.quantile(v, p), rel=1e-14) for c, v in columns.items() for p in PROBS}


def test_infinite_values_keep_their_rank(spark):
    df = spark.range(100_000).selectExpr("CASE WHEN id < 60000 THEN double('-inf') ELSE double(id) END AS x")
    got = {r.prob: r.value for r in exact_quantiles(df, ["x"], [0.25, 0.75]).collect()}
    assert got == {0.25: float("-inf"), 0.75: 74999.25}
