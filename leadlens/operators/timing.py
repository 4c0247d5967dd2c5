"""How long things take: days until leads convert, seconds until pages answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.nulls import is_present, nan_to_null
from .journeys import page


def time_to_convert_curve(visits: DataFrame) -> DataFrame:
    """Share of leads still open after each number of days, per lead source.

    A lead that has not converted counts among those at risk up to the last
    day on which it was seen open, and tells nothing about later days.
    """
    days = F.col("time_to_convert").cast("double")
    once = visits.where(F.col("lead_source").isNotNull() & F.col("conversion").isNotNull() & is_present(visits, "time_to_convert")).select(
        "visit_id", "lead_source", "conversion", days.alias("days")).distinct()
    # Leads are counted per source and day before they are put in order.
    counts = once.groupBy("lead_source", "days").agg(F.count(F.lit(1)).alias("leads"), F.count_if("conversion").alias("conversions"))
    later = Window.partitionBy("lead_source").orderBy(F.desc("days"))
    steps = counts.withColumn("at_risk", F.sum("leads").over(later)).where("conversions > 0")
    stay = 1 - F.col("conversions") / F.col("at_risk")
    return steps.select("lead_source", "days", "at_risk", "conversions",
                        F.product(stay).over(Window.partitionBy("lead_source").orderBy("days")).alias("open_share"))


def _at_rank(share: float) -> Column:
    """The interpolated value at ``share`` of the way through a page's sorted values."""
    rank = (F.col("n") - 1) * F.lit(share)
    value = lambda k: F.max(F.when((F.col("upto") - F.col("times") <= k) & (k < F.col("upto")), F.col("seconds")))
    low, high = value(F.floor(rank)), value(F.ceil(rank))
    return low + (high - low) * F.max(rank - F.floor(rank))


def page_health(visits: DataFrame) -> DataFrame:
    """Visits, share of failed ones and response times (median and 95th percentile) per page.

    Exact percentiles come from the number of times each value occurs, so no
    task holds the values of a busy page in memory.
    """
    seconds = nan_to_null(visits, "response_time").cast("double")
    once = visits.where(F.col("uri_stem").isNotNull()).select("visit_id", page().alias("page"), "status_code", seconds.alias("seconds")).distinct()
    status = F.col("status_code")
    counts = once.groupBy("page", "seconds").agg(F.count(F.lit(1)).alias("visits"), F.count_if(status >= 400).alias("failed"),
                                                 F.count(status).alias("answered"))
    timed = F.when(F.col("seconds").isNotNull(), F.col("visits")).otherwise(0)
    whole = Window.partitionBy("page")
    ranked = counts.withColumn("times", timed).select("*", F.sum("times").over(whole.orderBy("seconds")).alias("upto"), F.sum("times").over(whole).alias("n"))
    return ranked.groupBy("page").agg(
        F.sum("visits").alias("visits"), F.try_divide(F.sum("failed"), F.sum("answered")).alias("error_share"),
        _at_rank(0.5).alias("response_p50"), _at_rank(0.95).alias("response_p95"))
