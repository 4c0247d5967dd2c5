"""Tables of scored visits and leads hold every complete input row, unchanged, with the right labels."""

import os

import pytest
from pyspark.sql import functions as F

from leadlens.operators import sales
from leadlens.plans import models
from leadlens.sources.tables import read_visits

INPUTS = ["session_duration", "pages_per_visit", "ai_success_rate", "bounce_rate", "feedback_rating", "time_to_convert",
          "sales_rep", "lead_source", "device_type", "customer_type", "funnel_stage"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def complete(df):
    for name in INPUTS:
        # NaN is the only value whose text is "NaN"; no category has that name.
        df = df.where(F.col(name).isNotNull() & (F.col(name).cast("string") != "NaN"))
    return df


def assert_same_rows(got, want):
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def band(p):
    return "Hot" if p >= 0.75 else "Warm" if p >= 0.5 else "Cold"


def test_scored_visits_keep_their_columns(spark, small):
    scored = models.score_leads(spark, small)
    assert_same_rows(scored.drop("conversion_proba"), complete(read_visits(spark, small)))
    assert scored.where(~F.col("conversion_proba").between(0, 1) | F.col("conversion_proba").isNull()).count() == 0
    spread = scored.groupBy(*INPUTS).agg((F.max("conversion_proba") - F.min("conversion_proba")).alias("spread"))
    assert spread.agg(F.max("spread")).first()[0] == 0.0


def test_compact_money_labels(spark):
    rows = [("a", 1_500_000.0), ("a", 1_000_000.0), ("b", 2_000_000.0), ("c", 999.4), ("d", 3_000.0), ("e", 1_240.0), (None, 5.0)]
    got = sales.compact_labels(spark.createDataFrame(rows, "product string, revenue_impact double")).collect()
    assert {r["product"]: r.revenue_label for r in got} == {"a": "P2.5 M", "b": "P2 M", "c": "P999", "d": "P3 K", "e": "P1.2 K"}
