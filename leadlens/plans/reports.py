"""Report bundles: one slice, many results.

A bundle applies its slice once, keeps the slice's few columns in memory
while its members run, and returns a :class:`ReportBundle` (a
``dict[str, DataFrame]`` whose ``release()`` frees the cached slice).  The jobs at
the bottom run a bundle for the standard slices and stack its members into
one table of (section, row as JSON) so a bundle can be stored or shipped as
a single result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model.forest import ENGAGEMENT_PARTS, ForestScorer, labelled_rows
from ..model.split import assign_split
from ..operators import profile, sales, scoring, traffic
from ..operators.slices import filter_rep, filter_segment
from ..schema import ENGAGEMENT_INPUTS
from ..session import work_path
from ..sources.sinks import write_table
from ..sources.tables import read_visits
from .models import fitted_model
from .slices import REP_SLICE, SEGMENT


class ReportBundle(dict):
    """Named result tables of one report; ``release()`` frees the cached slices."""

    def __init__(self, tables: dict[str, DataFrame], cached: list[DataFrame]):
        super().__init__(tables)
        self._cached = cached

    def release(self) -> None:
        """Unpersist the slices this bundle cached; its tables stay usable (recomputed)."""
        for df in self._cached:
            df.unpersist()
        self._cached = []


# Columns the executive, traffic and sales bundles read.
REPORT_COLUMNS = ["visit_id", "date", "client_ip", "country", "country_code", "sales_rep", "product",
                  "industry", "customer_type", "device_type", "lead_source", "funnel_stage", "conversion",
                  "bounce_rate", "revenue_impact", "session_duration", "pages_per_visit",
                  "ai_success_rate", "feedback_rating", "time_to_convert"]


def executive_report(visits: DataFrame, scorer: ForestScorer, countries=None, customer_types=None,
                     quarter: str | None = None) -> dict[str, DataFrame]:
    """Conversion and revenue KPIs with health band, rep performance and
    effectiveness by model, revenue forecast and country revenue of a segment."""
    s = filter_segment(visits.select(*REPORT_COLUMNS), countries, customer_types, quarter).persist()
    return ReportBundle({
        "conversion_kpi": sales.conversion_kpi(s),
        "health_band": sales.health(s),
        "revenue_kpi": sales.revenue_kpi(s),
        "rep_performance": sales.rep_performance(s),
        "rep_effectiveness": scoring.rep_effectiveness(scorer.score(s)),
        "revenue_forecast": sales.revenue_forecast(s),
        "revenue_by_country": sales.revenue_by_country(s),
    }, [s])


def traffic_report(visits: DataFrame, countries=None, customer_types=None,
                   quarter: str | None = None) -> dict[str, DataFrame]:
    """Visitors, weeks, quarter change, countries, devices, sources and bounces of a segment.

    Quarter-over-quarter needs earlier quarters, so it and the weekly series
    read the segment without its quarter; ``quarter`` names the current one
    (the busiest by default).
    """
    seg = filter_segment(visits.select(*REPORT_COLUMNS), countries, customer_types).persist()
    s = filter_segment(seg, quarter=quarter) if quarter else seg
    return ReportBundle({
        "users_by_country": traffic.users_by_country(s),
        "busiest_quarter": traffic.busiest_quarter(seg),
        "weekly_users": traffic.weekly_users(seg, quarter),
        "weekly_sessions": traffic.weekly_sessions(seg, quarter),
        "quarter_over_quarter": traffic.quarter_over_quarter(seg, quarter),
        "top_countries_by_duration": traffic.top_countries_by_duration(s),
        "device_share": traffic.device_share(s),
        "lead_source_share": traffic.lead_source_share(s),
        "bounce_by_device": traffic.bounce_by_device(s),
    }, [seg])


def sales_report(visits: DataFrame, scorer: ForestScorer, rep: str, grain: str, value) -> dict[str, DataFrame]:
    """Product forecast, product revenue, top segments, funnel, deals, deal revenue
    and conversion KPI of one rep and period, scored once."""
    s = filter_rep(visits.select(*REPORT_COLUMNS), rep, grain, value).persist()
    scored = scorer.score(s).persist()
    return ReportBundle({
        "product_forecast": scoring.product_forecast(scored),
        "revenue_by_product": sales.revenue_by_product(s),
        "top_segments": scoring.top_segments(scored),
        "funnel": sales.funnel(s),
        "deals_closed": sales.deals_closed(s),
        "avg_deal_revenue": sales.avg_deal_revenue(s),
        "conversion_kpi": sales.conversion_kpi(s),
    }, [scored, s])


def statistical_report(visits: DataFrame, engagement: ForestScorer) -> dict[str, DataFrame]:
    """Profiling, correlations, histograms, box stats, top industries and the
    engagement model's held-out accuracy, ROC AUC, acceptance and probability curve."""
    rows = labelled_rows(visits, ENGAGEMENT_INPUTS).select("visit_id", "conversion", *ENGAGEMENT_INPUTS)
    test = assign_split(rows, ENGAGEMENT_PARTS, "train").where(F.col("split") == "test")
    held_out = engagement.score(test).persist()
    return ReportBundle({
        "dataset_overview": profile.dataset_overview(visits),
        "duplicate_rows": profile.duplicate_rows(visits),
        "missing_by_column": profile.missing_by_column(visits),
        "describe_numeric": profile.describe_numeric(visits),
        "correlation_matrix": profile.correlation_matrix(visits),
        "duration_histogram": profile.duration_histogram(visits),
        "box_stats": profile.box_stats(visits),
        "top_industries": profile.top_industries(visits),
        "model_acceptance": scoring.model_acceptance(held_out),
        "prediction_curve": scoring.prediction_curve(held_out),
        "probability_histogram": profile.equal_width_histogram(held_out, scoring.PROBA, 30),
    }, [held_out])


def as_table(bundle: dict[str, DataFrame]) -> DataFrame:
    """Stack a bundle into (section, row) with each member row as JSON text."""
    parts = [df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in bundle.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stored(spark: SparkSession, name: str, bundle: ReportBundle) -> DataFrame:
    """The stacked bundle as a stored table; what the bundle kept in memory is freed."""
    path = work_path(spark, "reports", name, uuid.uuid4().hex)
    try:
        write_table(as_table(bundle), path)
    finally:
        bundle.release()
    return spark.read.parquet(path)


def executive_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executive bundle over the standard segment, with the stored lead model."""
    scorer, _, _ = fitted_model(spark, data_dir, "lead")
    return _stored(spark, "executive", executive_report(read_visits(spark, data_dir), scorer, **SEGMENT))


def traffic_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic bundle over the standard segment."""
    seg = dict(SEGMENT)
    return _stored(spark, "traffic", traffic_report(
        read_visits(spark, data_dir), seg["countries"], seg["customer_types"], seg["quarter"]))


def sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales bundle over the standard rep slice, with the stored lead model."""
    scorer, _, _ = fitted_model(spark, data_dir, "lead")
    return _stored(spark, "sales", sales_report(read_visits(spark, data_dir), scorer, **REP_SLICE))


def statistical_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistical bundle over the whole visit table, with the stored engagement model."""
    scorer, _, _ = fitted_model(spark, data_dir, "engagement")
    return _stored(spark, "statistical", statistical_report(read_visits(spark, data_dir), scorer))
