"""Operators over scored visits: bands, segments, rankings and model quality.

They accept any probability column (``conversion_proba`` by default), so
they work the same on a forest's scores and on any other scorer.  Ranks and
the ROC AUC are exact and distributed (see :mod:`leadlens.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import score_band, score_tier
from ..functions.nulls import all_present
from ..schema import LEAD_INPUTS, require_columns
from .base import rank_rows, with_visit_day
from .ranking import positions, running_totals
from .sales import trailing_forecast
from .slices import filter_by_score

PROBA = "conversion_proba"
# Acceptance limits of a scorer; both must be exceeded strictly.
MIN_ACCURACY = 0.70
MIN_AUC = 0.75


def with_score_band(df: DataFrame, score: str = PROBA) -> DataFrame:
    """Add ``score_band``: Hot, Warm or Cold (null for a null score)."""
    require_columns(df, [score], "with_score_band")
    return df.withColumn("score_band", score_band(score))


def with_score_tier(df: DataFrame, score: str = PROBA) -> DataFrame:
    """Add ``score_tier``: Very High, High, Medium, Low or Very Low."""
    require_columns(df, [score], "with_score_tier")
    return df.withColumn("score_tier", score_tier(score))


def with_prediction(df: DataFrame, score: str = PROBA, name: str = "prediction") -> DataFrame:
    """Hard label: 1 when the probability is above 0.5, else 0 (0.5 gives 0)."""
    require_columns(df, [score], "with_prediction")
    return df.withColumn(name, F.when(F.col(score) > 0.5, 1).otherwise(0).cast("int"))


def scored_inputs(df: DataFrame, inputs=LEAD_INPUTS) -> DataFrame:
    """Rows the model could score: every input present (NaN counts as missing)."""
    return df.where(all_present(df, list(inputs)))


def rep_effectiveness(scored: DataFrame, score: str = PROBA) -> DataFrame:
    """Per sales rep over rows with every model input: mean probability and the
    number of those rows with a lead source."""
    rows = scored_inputs(scored)
    return rows.groupBy("sales_rep").agg(F.avg(score).alias("avg_proba"),
                                         F.count("lead_source").alias("leads"))


def _product_rows(scored: DataFrame) -> DataFrame:
    v = with_visit_day(scored)
    return scored_inputs(v).where(F.col("product").isNotNull() & F.col("visit_day").isNotNull())


def product_conversion(scored: DataFrame, score: str = PROBA) -> DataFrame:
    """Mean probability and rows per product, over rows with every input, a product and a day."""
    return _product_rows(scored).groupBy("product").agg(
        F.avg(score).alias("avg_proba"), F.count(F.lit(1)).alias("rows"))


def product_forecast(scored: DataFrame, score: str = PROBA, key: str = "visit_id",
                     window: int = 2, growth: float = 1.05) -> DataFrame:
    """Mean probability per product smoothed over products in order of first appearance
    (smallest key), with a trailing ``window`` mean scaled by ``growth``."""
    agg = _product_rows(scored).groupBy("product").agg(
        F.min(key).alias("first_visit_id"), F.avg(score).alias("avg_proba"))
    ranked = rank_rows(agg, [F.asc("first_visit_id"), F.asc("product")])
    out = trailing_forecast(ranked, "position", "avg_proba", window, growth)
    return out.select("product", "first_visit_id", F.col("position").cast("int"), "avg_proba", "forecast")


def prediction_curve(scored: DataFrame, score: str = PROBA, label: str = "conversion",
                     key: str = "visit_id") -> DataFrame:
    """Labelled scored rows by ascending probability: 0-based position, key,
    probability and actual label (1/0)."""
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()) \
        .select(key, score, F.col(label).cast("int").alias("actual"))
    ranked = positions(rows, [F.col(score), F.col(key)])
    return ranked.select(F.col("position").cast("long"), key, score, "actual")


def top_segments(scored: DataFrame, by: str = "industry", threshold: float = 0.6, k: int = 10,
                 score: str = PROBA) -> DataFrame:
    """Among rows scoring at least ``threshold`` with every input, a product and
    an industry: the ``k`` groups of ``by`` with the highest mean probability."""
    rows = filter_by_score(scored_inputs(scored), threshold, score) \
        .where(F.col("product").isNotNull() & F.col("industry").isNotNull())
    agg = rows.groupBy(by).agg(F.avg(score).alias("avg_proba"),
                               F.avg("session_duration").alias("avg_duration"))
    top = agg.orderBy(F.desc("avg_proba"), F.asc(by)).limit(k)
    return rank_rows(top, [F.desc("avg_proba"), F.asc(by)]) \
        .select(by, "avg_proba", "avg_duration", F.col("position").cast("int"))


def top_leads(scored: DataFrame, threshold: float = 0.6, k: int = 20, score: str = PROBA,
              key: str = "visit_id") -> DataFrame:
    """The ``k`` best-scoring rows at or above ``threshold`` for follow-up."""
    rows = filter_by_score(scored, threshold, score)
    cols = [key, "sales_rep", "product", "industry", "session_duration", score, "conversion"]
    top = rows.select(*cols).orderBy(F.desc(score), F.asc(key)).limit(k)
    ranked = rank_rows(top, [F.desc(score), F.asc(key)])
    return ranked.select(F.col("position").cast("int"), *cols)


def best_new_leads(scored: DataFrame, threshold: float = 0.6, k: int = 20, score: str = PROBA,
                   key: str = "visit_id") -> DataFrame:
    """The ``k`` best-scoring new leads at or above ``threshold``, repeated deliveries counted once."""
    cols = [key, "sales_rep", "product", "industry", "session_duration", score]
    rows = filter_by_score(scored, threshold, score).select(*cols).dropDuplicates([key])
    order = [F.desc(score), F.asc(key)]
    return rank_rows(rows.orderBy(*order).limit(k), order).select(F.col("position").cast("int"), *cols)


def score_calibration(scored: DataFrame, score: str = PROBA, label: str = "conversion") -> DataFrame:
    """Mean prediction against the observed rate per decile of the score; equal scores share a decile."""
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = rows.groupBy(score).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label)).alias("hits"))
    placed = running_totals(per_score, [F.col(score)], {"below": F.col("n")})
    total = rows.agg(F.count(F.lit(1))).scalar()
    decile = (F.floor(F.col("below") * 10 / total) + 1).cast("int")
    return (placed.groupBy(decile.alias("decile"))
            .agg(F.sum("n").cast("long").alias("rows"), F.sum("hits").cast("long").alias("conversions"),
                 (F.sum(F.col(score) * F.col("n")) / F.sum("n")).alias("mean_proba"))
            .withColumn("observed_rate", F.col("conversions") / F.col("rows")))


def threshold_sensitivity(scored: DataFrame, score: str = PROBA, label: str = "conversion", step: int = 5) -> DataFrame:
    """Leads kept, conversions among them and conversions missed at each threshold in percent, from one pass."""
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    percents = range(0, 101, step)
    kept = {p: F.col(score) >= F.lit(p / 100.0) for p in percents}
    counts = rows.agg(F.count_if(F.col(label)).alias("all"), F.array(*(
        F.struct(F.lit(p).alias("threshold_pct"), F.count_if(kept[p]).alias("leads"),
                 F.count_if(kept[p] & F.col(label)).alias("conversions")) for p in percents)).alias("at"))
    return counts.select("all", F.inline("at")).select(
        "threshold_pct", "leads", "conversions", (F.col("all") - F.col("conversions")).alias("missed"),
        F.try_divide("conversions", "leads").alias("precision"), F.try_divide("conversions", "all").alias("recall"))


def accuracy(scored: DataFrame, score: str = PROBA, label: str = "conversion") -> DataFrame:
    """rows, correct and accuracy (null when no rows) of the hard label against the outcome."""
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    hit = (F.col(score) > 0.5) == F.col(label)
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("correct")) \
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows")))


def roc_auc(scored: DataFrame, score: str = PROBA, label: str = "conversion",
            group: str | None = None) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs
    where the positive scores higher, ties counting a half.

    Rows are first counted per distinct score; a running count of negatives
    below each score (range-partitioned, so no single task sorts everything)
    then gives the rank sum.  With ``group`` one result per group.
    """
    g = [group] if group else []
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = rows.groupBy(*g, score).agg(
        F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg"))
    order = [F.col(c) for c in g] + [F.col(score)]
    cum = running_totals(per_score, order, {"neg_before": F.col("neg")}, groups=g or None)
    credit = F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)
    out = cum.groupBy(*g).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                              F.sum(credit).alias("_credit"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_credit") / (F.col("positives").cast("double") * F.col("negatives")))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return out.select(*g, count("positives"), count("negatives"),
                      auc.alias("roc_auc"))


def model_acceptance(scored: DataFrame, score: str = PROBA, label: str = "conversion",
                     min_accuracy: float = MIN_ACCURACY, min_auc: float = MIN_AUC) -> DataFrame:
    """accuracy, roc_auc and accepted (both strictly above their limits; nulls fail)."""
    acc = accuracy(scored, score, label).select("accuracy").scalar()
    auc = roc_auc(scored, score, label).select("roc_auc").scalar()
    return scored.sparkSession.range(1).select(
        acc.alias("accuracy"), auc.alias("roc_auc"),
        F.coalesce((acc > min_accuracy) & (auc > min_auc), F.lit(False)).alias("accepted"))


def acceptance(metrics: DataFrame, min_accuracy: float = MIN_ACCURACY, min_auc: float = MIN_AUC) -> DataFrame:
    """Add ``accepted`` to a table with accuracy and roc_auc columns."""
    ok = (F.col("accuracy") > min_accuracy) & (F.col("roc_auc") > min_auc)
    return metrics.withColumn("accepted", F.coalesce(ok, F.lit(False)))
