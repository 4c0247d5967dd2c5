"""What single visitors do over time: sessions, sources of deals, paths to a conversion, returns.

A visitor is one ``client_ip`` text.  A proxy address can hold a large part of
all visits, so no step gathers a visitor's rows in one place: rows are ordered
within slices of a day, and only one or two summary rows per slice meet those
of the visitor's other slices.  Copies of a visit (equal keys) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_key
from .base import money_sum, with_visit_day

SLICE_MICROS = 24 * 3600 * 10**6


def timed_visits(visits: DataFrame, *columns: str) -> DataFrame:
    """Visits with an address and a time, once each: the key columns, ``columns``, ``micros`` and ``slice``."""
    micros = F.unix_micros(F.col("timestamp").cast("timestamp"))
    rows = visits.where(F.col("client_ip").isNotNull() & F.col("timestamp").isNotNull()).select(
        "client_ip", "timestamp", "visit_id", *columns, micros.alias("micros"), F.floor(micros / SLICE_MICROS).alias("slice"))
    # Copies of a visit fall into the same slice, next to each other.
    order = Window.partitionBy("client_ip", "slice").orderBy("micros", "visit_id")
    return (rows.withColumn("_before", F.lag("visit_id").over(order))
            .where(F.col("_before").isNull() | (F.col("_before") != F.col("visit_id"))).drop("_before"))


def visitor_sessions(visits: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """One row per session: a visitor's visits that follow each other within ``max_gap_minutes``.

    Sessions are first built within slices.  Only the first and the last of a
    slice can go on in a neighbouring one, so only these are joined across slices.
    """
    gap = max_gap_minutes * 60 * 10**6
    rows = timed_visits(visits, "uri_stem", "conversion")
    order = Window.partitionBy("client_ip", "slice").orderBy("micros", "visit_id")
    starts = F.coalesce(F.col("micros") - F.lag("micros").over(order) > gap, F.lit(True))
    numbered = rows.withColumn("_starts", starts.cast("int")).withColumn("part", F.sum("_starts").over(order))
    visit = F.struct("timestamp", "visit_id", "uri_stem")
    parts = numbered.groupBy("client_ip", "slice", "part").agg(
        F.min("micros").alias("low"), F.max("micros").alias("high"), F.min(visit).alias("entry"), F.max(visit).alias("exit"),
        F.count(F.lit(1)).alias("visits"), F.coalesce(F.bool_or("conversion"), F.lit(False)).alias("converted"))
    last = F.max("part").over(Window.partitionBy("client_ip", "slice"))
    parts = parts.withColumn("_edge", (F.col("part") == 1) | (F.col("part") == last))

    across = Window.partitionBy("client_ip").orderBy("low")
    goes_on = F.coalesce(F.col("low") - F.lag("high").over(across) <= gap, F.lit(False))
    edges = (parts.where("_edge").withColumn("_starts", (~goes_on).cast("int")).withColumn("session", F.sum("_starts").over(across))
             .groupBy("client_ip", "session").agg(F.min("entry").alias("entry"), F.max("exit").alias("exit"),
                                                  F.sum("visits").alias("visits"), F.bool_or("converted").alias("converted")))
    columns = ["client_ip", F.col("entry.timestamp").alias("session_start"), F.col("exit.timestamp").alias("session_end"), "visits",
               F.col("entry.uri_stem").alias("entry_page"), F.col("exit.uri_stem").alias("exit_page"), "converted"]
    return edges.select(columns).unionByName(parts.where("NOT _edge").select(columns))


def deal_attribution(visits: DataFrame) -> DataFrame:
    """One row per deal with the same visitor's latest visit strictly before it, null if there is none.

    Of several visits at that time the one with the largest key is the source.
    A slice passes its latest visit on to the visitor's next slice.
    """
    rows = timed_visits(visits, "lead_source", "conversion", "revenue_impact")
    source = F.struct("micros", "visit_id", "timestamp", "lead_source")
    earlier = Window.partitionBy("client_ip", "slice").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    deals = rows.withColumn("source", F.max(source).over(earlier)).where("conversion")
    latest = rows.groupBy("client_ip", "slice").agg(F.max(source).alias("latest"))
    handed_on = latest.select("client_ip", "slice", F.lag("latest").over(Window.partitionBy("client_ip").orderBy("slice")).alias("handed_on"))
    known = deals.join(handed_on, ["client_ip", "slice"]).select(
        "visit_id", "revenue_impact", F.coalesce("source", "handed_on").alias("source"))
    unknown = visits.where(F.col("conversion") & (F.col("client_ip").isNull() | F.col("timestamp").isNull()))
    unknown = unknown.select("visit_id", "revenue_impact").dropDuplicates(["visit_id"])
    return known.unionByName(unknown, allowMissingColumns=True).select(
        "visit_id", "revenue_impact", F.col("source.visit_id").alias("source_visit_id"),
        F.col("source.timestamp").alias("source_timestamp"), F.col("source.lead_source").alias("source_channel"))


def channel_credit(attributed: DataFrame) -> DataFrame:
    """Deals and revenue per source channel; the null channel holds deals without a known one."""
    return attributed.groupBy("source_channel").agg(F.count(F.lit(1)).alias("deals"), money_sum("revenue_impact").alias("revenue"))


def page(uri: str | Column = "uri_stem") -> Column:
    """The address of a page without its query string."""
    return F.substring_index(uri, "?", 1)


def journeys(visits: DataFrame) -> DataFrame:
    """``client_ip``, ``journey``, ``place`` and ``page`` of all visits that lead to a conversion.

    A journey is a conversion with the visitor's visits since the one before.
    """
    rows = timed_visits(visits.where(F.col("uri_stem").isNotNull()), page().alias("page"), "conversion")
    order = Window.partitionBy("client_ip", "slice").orderBy("micros", "visit_id")
    deal = F.coalesce(F.col("conversion"), F.lit(False)).cast("long")
    placed = rows.select("client_ip", "slice", "page", deal.alias("deal"), F.struct("micros", "visit_id").alias("place"),
                         F.coalesce(F.sum(deal).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    # How many conversions a visitor had before each slice, and has in all.
    slices = placed.groupBy("client_ip", "slice").agg(F.sum("deal").alias("deals"))
    past = Window.partitionBy("client_ip").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("client_ip", "slice", F.coalesce(F.sum("deals").over(past), F.lit(0)).alias("past"),
                           F.sum("deals").over(Window.partitionBy("client_ip")).alias("all"))
    numbered = placed.join(slices, ["client_ip", "slice"]).withColumn("journey", F.col("past") + F.col("before"))
    return numbered.where(F.col("journey") < F.col("all")).select("client_ip", "journey", "place", "page")


def conversion_paths(steps: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Paths of two and three pages that at least ``min_share`` of all journeys contain, in that order.

    ``steps`` are rows of :func:`journeys`.  A path can only be common if its
    pages are, so rare pages go first and rare pairs before triples are built.
    Of a journey, the earliest second page after the earliest first one tells
    which third pages may follow, so it counts once per path however long it is.
    """
    key = ["client_ip", "journey"]
    total = steps.select(key).distinct().count()
    common = F.col("journeys") >= total * min_share - 1e-9
    once = steps.groupBy(*key, "page").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    pages = once.groupBy("page").agg(F.count(F.lit(1)).alias("journeys")).where(common).select("page")
    once = once.join(pages, "page")
    second = steps.join(pages, "page").select(*key, F.col("page").alias("b"), "place")
    pairs = (once.select(*key, F.col("page").alias("a"), "first").join(second, key).where(F.col("place") > F.col("first"))
             .groupBy(*key, "a", "b").agg(F.min("place").alias("reached")))
    common_pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("journeys")).where(common)
    third = once.select(*key, F.col("page").alias("c"), "last")
    triples = (pairs.join(common_pairs.select("a", "b"), ["a", "b"]).join(third, key).where(F.col("last") > F.col("reached"))
               .groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("journeys")).where(common))
    share = (F.col("journeys") / F.lit(total)).alias("share")
    return (common_pairs.select(F.concat_ws(" > ", "a", "b").alias("path"), "journeys", share)
            .unionByName(triples.select(F.concat_ws(" > ", "a", "b", "c").alias("path"), "journeys", share)))


def visitor_retention(visits: DataFrame) -> DataFrame:
    """Visitors who come back, per month of their first visit and months since."""
    rows = with_visit_day(visits).where(F.col("client_ip").isNotNull() & F.col("visit_day").isNotNull())
    months = rows.select("client_ip", F.trunc("visit_day", "month").alias("month")).distinct()
    # A visitor has one row per month, however many visits.
    first = F.min("month").over(Window.partitionBy("client_ip"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    counts = months.withColumn("cohort", first).groupBy("cohort", since).agg(F.count(F.lit(1)).alias("users"))
    whole = F.max(F.when(F.col("months_since") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", whole).select(
        month_key("cohort").alias("cohort_month"), "months_since", "cohort_users", "users",
        (F.col("users") / F.col("cohort_users")).alias("share"))
