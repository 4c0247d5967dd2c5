"""Streaming KPIs: running results, restart from a checkpoint, no double counting."""

from pyspark.sql import functions as F

from leadlens.operators.sales import conversion_kpi, monthly_revenue
from leadlens.operators.quality import dedupe_visits
from leadlens.plans.streams import run_conversion_kpi, run_monthly_revenue
from leadlens.sources.tables import read_visits


def test_stream_resumes_without_loss_or_double_count(spark, sf001, scratch):
    visits = read_visits(spark, sf001)
    src = f"{scratch}/incoming"
    first, second = visits.randomSplit([0.5, 0.5], seed=1)
    first.write.parquet(f"{src}/part=1")
    ck, sink = f"{scratch}/ck", f"{scratch}/sink"
    mid = run_conversion_kpi(spark, src, visits.schema, ck, sink, file_glob="*.parquet").first()
    assert mid.visits == first.count()
    second.write.parquet(f"{src}/part=2")
    final = run_conversion_kpi(spark, src, visits.schema, ck, sink, file_glob="*.parquet").first()
    expect = conversion_kpi(visits).first()
    assert (final.visits, final.conversions, final.rate) == (expect.visits, expect.conversions, expect.rate)


def test_stream_monthly_revenue_counts_copies_once(spark, sf001, scratch):
    visits = read_visits(spark, sf001)
    src = f"{scratch}/incoming"
    visits.write.parquet(f"{src}/part=1")
    visits.limit(500).write.parquet(f"{src}/part=2")  # re-delivered copies
    got = run_monthly_revenue(spark, src, visits.schema, f"{scratch}/ck", f"{scratch}/sink", file_glob="*.parquet")
    expect = monthly_revenue(dedupe_visits(visits))
    assert sorted(got.collect()) == sorted(expect.collect())
