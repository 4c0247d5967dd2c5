"""Model jobs: fit, store, evaluate and apply the lead and engagement forests.

A model is fitted once per visit table and stored under
``<spark.checkpoint.dir>/leadlens/models/<kind>-<key>``, where the key
names the table's input files; later jobs over the same table load it
instead of refitting.  Scoring is a per-row transform with no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.labels import score_band, score_tier
from ..model.diagnostics import (CALIBRATED, calibration_error, fit_calibration,
                                 permutation_importance as input_importance, split_rows)
from ..model.forest import (BoostedParams, ForestScorer, load_scorer, save_scorer, train_engagement_model,
                            train_lead_model as fit_lead)
from ..operators.base import rank_rows
from ..operators.scoring import PROBA, acceptance, best_new_leads as best_leads
from ..session import data_key, work_path
from ..sources.sinks import write_table
from ..sources.tables import read_lead_batch, read_visits, read_whatif

_TRAINERS = {"lead": fit_lead, "engagement": train_engagement_model,
             "boosted": lambda visits: fit_lead(visits, BoostedParams())}
# Bumped whenever training or the stored layout changes, so older stores are not reused.
STORE_FORMAT = "7"


def model_folder(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Where the ``kind`` models of this data folder's visit table are stored.

    The key sums up the names, sizes and times of the table's files, so a
    table rewritten in place gets a new model.
    """
    files = read_visits(spark, data_dir).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return work_path(spark, "models", f"{kind}-{data_key(STORE_FORMAT, data_dir, *state)}")


def _load(spark: SparkSession, folder: str) -> tuple[ForestScorer, DataFrame] | None:
    try:
        published = spark.read.parquet(f"{folder}/metrics")
    except AnalysisException:
        return None
    fit = published.agg(F.min("fit")).first()[0]
    if fit is None:
        return None
    return load_scorer(spark, f"{folder}/{fit}"), published.where(F.col("fit") == fit).drop("fit")


def is_stored(spark: SparkSession, data_dir: str, kind: str = "lead") -> bool:
    """Whether the ``kind`` model of this data folder is already stored."""
    return _load(spark, model_folder(spark, data_dir, kind)) is not None


def fitted_model(spark: SparkSession, data_dir: str, kind: str = "lead") -> tuple[ForestScorer, DataFrame, str]:
    """(scorer, per-split metrics, folder): loaded when stored, else fitted and stored.

    Every fit is saved in a folder of its own and counts once its metrics are
    written, so a job that dies half-way leaves nothing that later ones trip over.
    """
    folder = model_folder(spark, data_dir, kind)
    found = _load(spark, folder)
    if found is None:
        scorer, metrics = _TRAINERS[kind](read_visits(spark, data_dir))
        fit = uuid.uuid4().hex
        save_scorer(scorer, f"{folder}/{fit}")
        metrics.withColumn("fit", F.lit(fit)).write.mode("append").parquet(f"{folder}/metrics")
        metrics.unpersist()
        found = _load(spark, folder)
    return found[0], found[1], folder


def train_lead_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the lead model; rows, positives, accuracy and ROC AUC per split."""
    _, metrics, _ = fitted_model(spark, data_dir, "lead")
    return metrics.select("split", "rows", "positives", "accuracy", "roc_auc")


def score_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit with all inputs, with the lead model's conversion probability."""
    scorer, _, _ = fitted_model(spark, data_dir, "lead")
    return scorer.score(read_visits(spark, data_dir))


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job: fit, store and evaluate the model, then score every
    complete visit and write the scored table with its band."""
    scorer, _, folder = fitted_model(spark, data_dir, "lead")
    scored = scorer.score(read_visits(spark, data_dir)).withColumn("score_band", score_band(PROBA))
    path = f"{folder}/scored/{uuid.uuid4().hex}"
    write_table(scored, path)
    return spark.read.parquet(path)


def score_lead_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new-lead batch with the stored lead model (loaded, not refitted)
    and write it with bands and tiers."""
    scorer, _, folder = fitted_model(spark, data_dir, "lead")
    scored = scorer.score(read_lead_batch(spark, data_dir)) \
        .withColumn("score_band", score_band(PROBA)).withColumn("score_tier", score_tier(PROBA))
    path = f"{folder}/batches/{uuid.uuid4().hex}"
    write_table(scored, path)
    return spark.read.parquet(path)


def select_lead_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest with boosted trees on validation rows and save the better one.

    Both learn from the same training rows; test rows only report quality.
    The chosen model is saved under ``models/chosen``, ready to score new leads.
    """
    scorers, figures = {}, []
    for name, kind in (("forest", "lead"), ("boosted", "boosted")):
        scorers[name], metrics, _ = fitted_model(spark, data_dir, kind)
        of = lambda split, value: F.max(F.when(F.col("split") == split, F.col(value)))
        figures.append(metrics.agg(of("validation", "roc_auc").alias("validation_roc_auc"),
                                   of("test", "accuracy").alias("accuracy"), of("test", "roc_auc").alias("roc_auc"))
                       .select(F.lit(name).alias("model"), "*"))
    # Two rows of figures reach the Spark driver.
    rows = figures[0].unionByName(figures[1]).collect()
    best = max(rows, key=lambda r: (r.validation_roc_auc or 0.0, r.model == "forest")).model
    save_scorer(scorers[best], work_path(spark, "models", "chosen", uuid.uuid4().hex))
    compared = acceptance(spark.createDataFrame(rows, figures[0].schema))
    return compared.select("model", "validation_roc_auc", F.col("accuracy").alias("test_accuracy"),
                           F.col("roc_auc").alias("test_roc_auc"), (F.col("model") == best).alias("chosen"), "accepted")


def best_new_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new leads most likely to convert by the stored lead model, for follow-up."""
    scorer, _, _ = fitted_model(spark, data_dir, "lead")
    return best_leads(scorer.score(read_lead_batch(spark, data_dir)))


def _calibration(spark: SparkSession, data_dir: str, scorer: ForestScorer, folder: str) -> IsotonicRegressionModel:
    """The model's calibration map: loaded when stored, else fitted on validation rows and stored.

    Its error on test rows, before and after, is stored beside it.
    """
    try:
        fit = spark.read.parquet(f"{folder}/calibration_errors").agg(F.min("fit")).first()[0]
    except AnalysisException:
        fit = None
    if fit is None:
        visits, fit = read_visits(spark, data_dir), uuid.uuid4().hex
        calibration = fit_calibration(scorer.score(split_rows(visits, scorer, "validation")))
        calibration.save(f"{folder}/calibrations/{fit}")
        errors = calibration_error(scorer.score(split_rows(visits, scorer, "test")), calibration)
        errors.withColumn("fit", F.lit(fit)).write.mode("append").parquet(f"{folder}/calibration_errors")
    return IsotonicRegressionModel.load(f"{folder}/calibrations/{fit}")


def calibrated_lead_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """New leads with probabilities that match the conversion rates seen on validation rows."""
    scorer, _, folder = fitted_model(spark, data_dir, "lead")
    leads = read_lead_batch(spark, data_dir).select("visit_id", *scorer.inputs).dropDuplicates(["visit_id"])
    scored = scorer.score(leads).select("visit_id", PROBA)
    return _calibration(spark, data_dir, scorer, folder).transform(scored).select("visit_id", PROBA, CALIBRATED)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the stored lead model's quality on test rows depends on each input."""
    scorer, _, _ = fitted_model(spark, data_dir, "lead")
    return input_importance(split_rows(read_visits(spark, data_dir), scorer, "test"), scorer)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lead model, save and load it, and compare both models' scores
    on every complete visit in one pass (no join)."""
    visits = read_visits(spark, data_dir)
    scorer, _ = fit_lead(visits, evaluate=False)
    copy = load_scorer(spark, save_scorer(scorer, work_path(spark, "models", "copies", uuid.uuid4().hex)))
    before = scorer.score(visits, "proba_before")
    both = copy.score(before, "proba_after")
    return both.select("visit_id", "proba_before", "proba_after",
                       (F.col("proba_before") == F.col("proba_after")).alias("same"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance per lead-model feature, largest first."""
    scorer, _, _ = fitted_model(spark, data_dir, "lead")
    # One row per model feature.
    rows = spark.createDataFrame(scorer.feature_importance(), "feature string, importance double")
    return rank_rows(rows, [F.desc("importance"), F.asc("feature")]) \
        .select("feature", "importance", F.col("position").cast("int"))


def engagement_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the engagement forest; test accuracy, ROC AUC and acceptance."""
    _, metrics, _ = fitted_model(spark, data_dir, "engagement")
    train_rows = metrics.where(F.col("split") == "train").select("rows").scalar()
    test = metrics.where(F.col("split") == "test")
    out = test.select(train_rows.alias("train_rows"), F.col("rows").alias("test_rows"),
                      "accuracy", "roc_auc")
    return acceptance(out)


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if scenarios scored by the engagement model: probability and verdict.

    Success and bounce are given in percent and enter the model as fractions.
    """
    scorer, _, _ = fitted_model(spark, data_dir, "engagement")
    s = read_whatif(spark, data_dir)
    inputs = s.select(
        "scenario_id",
        F.col("session_duration").cast("double").alias("session_duration"),
        F.col("pages_per_visit").cast("double").alias("pages_per_visit"),
        (F.col("ai_success_rate").cast("double") / 100).alias("ai_success_rate"),
        (F.col("bounce_rate").cast("double") / 100).alias("bounce_rate"),
        F.col("feedback_rating").cast("double").alias("feedback_rating"))
    scored = scorer.score_keep_all(inputs)
    verdict = F.when(F.col(PROBA) > 0.5, "Will Convert").when(F.col(PROBA) <= 0.5, "Will Not Convert")
    return scored.select("scenario_id", PROBA, verdict.alias("verdict"))
