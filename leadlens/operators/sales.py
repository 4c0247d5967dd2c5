"""Sales KPIs, revenue breakdowns and the moving-average forecast.

Every row counts, repeated rows too: these are statements about the table
as delivered.  Rates divide by all rows, null labels included.  Money is
summed exactly (see :mod:`leadlens.operators.base`).  The "assumed previous"
values are the current value times a fixed factor, not history; the factor
is a parameter so callers can see and change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_key, month_label, quarter_label
from ..functions.labels import health_band, money_label, percent_label, fixed, HEALTH_TARGET
from .base import count_true, money_mean, money_parts, money_sum, money_total, over_all, rank_rows, rate_percent, with_visit_day


def conversion_kpi(df: DataFrame, prior_factor: float = 0.9) -> DataFrame:
    """visits, conversions, rate (percent, 0 when empty), assumed_previous, delta."""
    base = df.agg(F.count(F.lit(1)).alias("visits"), count_true("conversion").alias("conversions"))
    rate = rate_percent(F.col("conversions"), F.col("visits"))
    return (base.withColumn("rate", rate)
                .withColumn("assumed_previous", F.col("rate") * F.lit(float(prior_factor)))
                .withColumn("delta", F.col("rate") - F.col("assumed_previous")))


def revenue_kpi(df: DataFrame, prior_factor: float = 0.85) -> DataFrame:
    """total_revenue (0 when none), assumed_previous, delta."""
    return (df.agg(money_sum("revenue_impact").alias("total_revenue"))
              .withColumn("assumed_previous", F.col("total_revenue") * F.lit(float(prior_factor)))
              .withColumn("delta", F.col("total_revenue") - F.col("assumed_previous")))


def rep_revenue(df: DataFrame) -> DataFrame:
    """Revenue sum per non-null sales rep."""
    return (df.where(F.col("sales_rep").isNotNull())
              .groupBy("sales_rep").agg(money_sum("revenue_impact").alias("revenue")))


def rep_totals(df: DataFrame) -> DataFrame:
    """One row: reps (distinct non-null reps) and mean_rep_revenue.

    The mean of the per-rep sums equals the exact revenue of rows with a rep
    divided by the number of reps, so it is computed that way in one pass
    and does not depend on summation order.
    """
    with_rep = df.where(F.col("sales_rep").isNotNull())
    return with_rep.agg(F.count_distinct("sales_rep").alias("reps"),
                        money_sum("revenue_impact").alias("_rep_revenue")) \
        .select("reps", F.when(F.col("reps") > 0, F.col("_rep_revenue") / F.col("reps"))
                .alias("mean_rep_revenue"))


def rep_performance(df: DataFrame, prior_factor: float = 0.88, reps: DataFrame | None = None) -> DataFrame:
    """Mean over reps of each rep's revenue sum, with assumed previous and delta.

    With ``reps`` (a one-column table of rep names) the mean runs over that
    list, so idle reps count with 0 and reps outside it are left out.
    """
    if reps is None:
        base = rep_totals(df)
    else:
        per_rep = F.broadcast(reps.select("sales_rep").distinct()).join(
            rep_revenue(df), "sales_rep", "left").fillna({"revenue": 0.0})
        base = per_rep.agg(F.count(F.lit(1)).alias("reps"), F.avg("revenue").alias("mean_rep_revenue"))
    return (base.withColumn("assumed_previous", F.col("mean_rep_revenue") * F.lit(float(prior_factor)))
                .withColumn("delta", F.col("mean_rep_revenue") - F.col("assumed_previous")))


def deals_closed(df: DataFrame, prior_factor: float = 0.9) -> DataFrame:
    """deals (conversions) and delta, the integer part of deals - factor x deals."""
    d = F.col("deals")
    return (df.agg(count_true("conversion").alias("deals"))
              .withColumn("delta", (d.cast("double") - F.lit(float(prior_factor)) * d.cast("double"))
                          .cast("long")))


def avg_deal_revenue(df: DataFrame, benchmark: float = 1000.0) -> DataFrame:
    """Mean revenue over all rows with a value, converted or not, and its gap to a benchmark."""
    return (df.agg(money_mean("revenue_impact").alias("avg_revenue"))
              .withColumn("benchmark", F.lit(float(benchmark)))
              .withColumn("gap", F.col("avg_revenue") - F.col("benchmark")))


def monthly_revenue(df: DataFrame) -> DataFrame:
    """Revenue per calendar month of the visit day: month, label, revenue."""
    v = with_visit_day(df).where(F.col("visit_day").isNotNull())
    return (v.groupBy(month_key().alias("month"))
             .agg(F.min("visit_day").alias("_first"), money_sum("revenue_impact").alias("revenue"))
             .select("month", month_label("_first").alias("label"), "revenue"))


def trailing_forecast(df: DataFrame, order_col: str, value_col: str, window: int = 2,
                      growth: float = 1.05, name: str = "forecast") -> DataFrame:
    """growth x mean of this row's value and the previous ``window - 1`` rows'.

    Runs over an aggregated, dimension-sized table (months or products), so
    a single ordered window is cheap.  Rows count, so gaps are skipped.
    """
    w = Window.orderBy(order_col).rowsBetween(-(window - 1), 0)
    return df.withColumn(name, F.avg(value_col).over(w) * F.lit(float(growth)))


def revenue_forecast(df: DataFrame, window: int = 2, growth: float = 1.05, order: str = "time") -> DataFrame:
    """Monthly revenue with a trailing mean scaled by ``growth`` as the forecast.

    ``order="time"`` smooths in calendar order; ``order="label"`` smooths in
    alphabetical order of the ``Mar 2024`` labels, as a label-sorted chart does.
    """
    monthly = monthly_revenue(df)
    key = "month" if order == "time" else "label"
    out = trailing_forecast(monthly, key, "revenue", window, growth)
    return out.select("month", "revenue", "forecast") if order == "time" else out


def revenue_by_country(df: DataFrame) -> DataFrame:
    """Revenue per non-null country code and the largest value (scales a map)."""
    agg = (df.where(F.col("country_code").isNotNull())
             .groupBy("country_code").agg(money_sum("revenue_impact").alias("revenue")))
    return agg.withColumn("max_revenue", over_all(F.max("revenue")))


def revenue_by_product(df: DataFrame) -> DataFrame:
    """Revenue per non-null product, ranked from highest, with the maximum."""
    agg = (df.where(F.col("product").isNotNull())
             .groupBy("product").agg(money_sum("revenue_impact").alias("revenue")))
    ranked = rank_rows(agg, [F.desc("revenue"), F.asc("product")])
    return ranked.select("product", "revenue", F.col("position").cast("int"),
                         over_all(F.max("revenue")).alias("max_revenue"))


def product_revenue_by_domain(df: DataFrame, levels: DataFrame, dimension: str = "product") -> DataFrame:
    """Revenue per expected product level, 0 for products absent from the data.

    ``levels`` is the (dimension, level, position) table of expected levels.
    """
    domain = (levels.where(F.col("dimension") == dimension)
                    .select(F.col("level").alias(dimension), F.col("position").cast("int")))
    agg = (df.where(F.col(dimension).isNotNull())
             .groupBy(dimension).agg(money_sum("revenue_impact").alias("revenue")))
    # The domain is a short list of expected levels: broadcast it.
    return (F.broadcast(domain).join(agg, dimension, "left")
            .select(dimension, "position", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def funnel(df: DataFrame, stages: list[str] | None = None) -> DataFrame:
    """Rows per funnel stage, ordered by stage text descending (or by ``stages``),
    each as a percent of the first stage listed.  Counts are not cumulative."""
    agg = (df.where(F.col("funnel_stage").isNotNull())
             .groupBy("funnel_stage").agg(F.count(F.lit(1)).alias("rows")))
    if stages:
        order_map = F.create_map(*[x for i, s in enumerate(stages) for x in (F.lit(s), F.lit(i))])
        agg = agg.where(F.col("funnel_stage").isin(stages))
        ranked = rank_rows(agg, [order_map[F.col("funnel_stage")]])
    else:
        ranked = rank_rows(agg, [F.desc("funnel_stage")])
    first = over_all(F.max(F.when(F.col("position") == 1, F.col("rows"))))
    return ranked.select("funnel_stage", "rows", F.col("position").cast("int"),
                         (F.col("rows") * F.lit(100.0) / first).alias("percent_of_first"))


def health(df: DataFrame, target: float = HEALTH_TARGET) -> DataFrame:
    """Overall conversion rate rated Poor, OK or Good, and whether it meets the target."""
    kpi = conversion_kpi(df)
    return kpi.select("rate", health_band("rate").alias("band"),
                      (F.col("rate") >= F.lit(float(target))).alias("meets_target"))


def display_labels(df: DataFrame) -> DataFrame:
    """Display text for the headline KPIs: rate and delta as ``29.1%``, mean revenue with two decimals."""
    kpi = conversion_kpi(df)
    avg = avg_deal_revenue(df)
    row = kpi.select(percent_label("rate").alias("rate_label"),
                     percent_label("delta").alias("delta_label"))
    return row.select("*", avg.select(fixed("avg_revenue", 2)).scalar().alias("avg_label"))


def compact_labels(df: DataFrame, currency: str = "P") -> DataFrame:
    """Per-product revenue with a short money label such as ``P2.5 M``."""
    per_product = (df.where(F.col("product").isNotNull())
                     .groupBy("product").agg(money_sum("revenue_impact").alias("revenue")))
    return per_product.select("product", "revenue",
                              money_label(F.col("revenue"), currency).alias("revenue_label"))


def segment_kpis(slice_df: DataFrame) -> DataFrame:
    """Headline KPIs of a slice in one row: visits, conversions, rate, total
    revenue, mean revenue per rep and distinct visitors."""
    totals = slice_df.agg(
        F.count(F.lit(1)).alias("visits"),
        count_true("conversion").alias("conversions"),
        money_sum("revenue_impact").alias("total_revenue"),
        F.count_distinct("client_ip").alias("users"))
    mean_rep = rep_totals(slice_df).select("mean_rep_revenue").scalar()
    return totals.select(
        "visits", "conversions", rate_percent(F.col("conversions"), F.col("visits")).alias("rate"),
        "total_revenue", mean_rep.alias("mean_rep_revenue"), "users")


def rep_quarter_scorecard(df: DataFrame) -> DataFrame:
    """Every rep's visits, deals, rate, revenue and mean revenue per quarter, in one pass."""
    v = with_visit_day(df).where(F.col("sales_rep").isNotNull() & F.col("visit_day").isNotNull())
    agg = v.groupBy("sales_rep", quarter_label().alias("quarter")).agg(
        F.count(F.lit(1)).alias("visits"),
        count_true("conversion").alias("deals"),
        money_sum("revenue_impact").alias("revenue"),
        money_mean("revenue_impact").alias("avg_revenue"))
    return agg.select("sales_rep", "quarter", "visits", "deals",
                      rate_percent(F.col("deals"), F.col("visits")).alias("rate"),
                      "revenue", "avg_revenue")


def lead_source_conversion(df: DataFrame) -> DataFrame:
    """Per non-null lead source: visits, deals, conversion rate and revenue,
    ranked by rate (ties by source) so channels compare by outcome, not volume."""
    agg = (df.where(F.col("lead_source").isNotNull()).groupBy("lead_source")
             .agg(F.count(F.lit(1)).alias("visits"), count_true("conversion").alias("deals"),
                  money_sum("revenue_impact").alias("revenue")))
    rated = agg.withColumn("rate", rate_percent(F.col("deals"), F.col("visits")))
    ranked = rank_rows(rated, [F.desc("rate"), F.asc("lead_source")])
    return ranked.select("lead_source", "visits", "deals", "rate", "revenue", F.col("position").cast("int"))


def monthly_conversion_trend(df: DataFrame) -> DataFrame:
    """Visits, conversions and conversion rate per calendar month of the visit day."""
    v = with_visit_day(df).where(F.col("visit_day").isNotNull())
    agg = v.groupBy(month_key().alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), count_true("conversion").alias("conversions"))
    return agg.select("month", "visits", "conversions",
                      rate_percent(F.col("conversions"), F.col("visits")).alias("rate"))


def deal_size_mix(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Rows, conversion rate and revenue per expected deal size, in business order;
    a size without visits has zero rows and revenue and a null rate."""
    domain = (levels.where(F.col("dimension") == "deal_size")
                    .select(F.col("level").alias("deal_size"), F.col("position").cast("int")))
    agg = (df.where(F.col("deal_size").isNotNull()).groupBy("deal_size")
             .agg(F.count(F.lit(1)).alias("rows"), count_true("conversion").alias("deals"),
                  money_sum("revenue_impact").alias("revenue")))
    # The domain is the short list of expected sizes.
    joined = F.broadcast(domain).join(agg, "deal_size", "left")
    return joined.select("deal_size", "position", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                         F.when(F.col("rows") > 0, F.col("deals") * F.lit(100.0) / F.col("rows")).alias("rate"),
                         F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def rep_product_matrix(df: DataFrame) -> DataFrame:
    """Visits, deals, conversion rate and revenue per (sales rep, product) pair
    with at least one row, in one pass, for territory planning."""
    v = df.where(F.col("sales_rep").isNotNull() & F.col("product").isNotNull())
    agg = v.groupBy("sales_rep", "product").agg(
        F.count(F.lit(1)).alias("visits"), count_true("conversion").alias("deals"),
        money_sum("revenue_impact").alias("revenue"))
    return agg.select("sales_rep", "product", "visits", "deals",
                      rate_percent(F.col("deals"), F.col("visits")).alias("rate"), "revenue")


def _for_each_pick(df: DataFrame) -> DataFrame:
    """Each row once per pick of country and customer type that it falls under; null means any."""
    country, kind, any_ = F.col("country"), F.col("customer_type"), F.lit(None).cast("string")
    pick = lambda c, k: F.struct(c.alias("country"), k.alias("customer_type"))
    picks = F.array_compact(F.array(
        pick(any_, any_), F.when(country.isNotNull(), pick(country, any_)), F.when(kind.isNotNull(), pick(any_, kind)),
        F.when(country.isNotNull() & kind.isNotNull(), pick(country, kind))))
    return df.withColumn("pick", F.explode(picks)).drop("country", "customer_type")


def _picks_per_visitor(visitors: DataFrame) -> DataFrame:
    """Each quarter's visitors once per pick they count for, from distinct quarter, country, type and visitor."""
    any_ = F.lit(None).cast("string")
    pick = lambda c, k: F.struct(c.alias("country"), k.alias("customer_type"))
    both = F.col("country").isNotNull() & F.col("customer_type").isNotNull()
    seen = visitors.groupBy("quarter", "client_ip").agg(
        F.collect_set("country").alias("countries"), F.collect_set("customer_type").alias("kinds"),
        F.collect_list(F.when(both, pick(F.col("country"), F.col("customer_type")))).alias("pairs"))
    return seen.select("quarter", F.explode(F.concat(
        F.array(pick(any_, any_)), F.transform("countries", lambda c: pick(c, any_)),
        F.transform("kinds", lambda k: pick(any_, k)), "pairs")).alias("pick"))


def executive_cube(df: DataFrame) -> DataFrame:
    """The figures of :func:`segment_kpis` for every quarter with any or one country and customer type.

    Visits are first added up per country, type, quarter and rep, so only that
    small table is repeated per pick.  Visitors are gathered once per quarter
    with the picks that they count for, so none is held several times.
    """
    cell = ["quarter", "country", "customer_type"]
    v = with_visit_day(df).where(F.col("visit_day").isNotNull()).withColumn("quarter", quarter_label())
    exact, rest = money_parts("revenue_impact")
    cells = v.groupBy(*cell, "sales_rep").agg(
        F.count(F.lit(1)).alias("visits"), count_true("conversion").alias("conversions"),
        exact.alias("exact"), rest.alias("rest"))
    of_rep = lambda c: F.sum(F.when(F.col("sales_rep").isNotNull(), F.col(c)))
    kpis = _for_each_pick(cells).groupBy("pick", "quarter").agg(
        F.sum("visits").alias("visits"), F.sum("conversions").alias("conversions"),
        F.coalesce(money_total(F.sum("exact"), F.sum("rest")), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(money_total(of_rep("exact"), of_rep("rest")), F.lit(0.0)).alias("rep_revenue"),
        F.count_distinct("sales_rep").alias("reps"))
    visitors = v.where(F.col("client_ip").isNotNull()).select(*cell, "client_ip").distinct()
    users = _picks_per_visitor(visitors).groupBy("pick", "quarter").agg(F.count(F.lit(1)).alias("users"))
    return kpis.join(users, ["pick", "quarter"], "left").select(
        "pick.country", "pick.customer_type", "quarter", "visits", "conversions",
        rate_percent(F.col("conversions"), F.col("visits")).alias("rate"), "total_revenue",
        F.try_divide("rep_revenue", "reps").alias("mean_rep_revenue"), F.coalesce("users", F.lit(0)).cast("long").alias("users"))
