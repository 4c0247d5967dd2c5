"""Random-forest scorers built on Spark ML.

A :class:`ForestScorer` is a fitted ``PipelineModel`` (feature projection,
vector assembly, forest) plus its frozen :class:`FeatureLayout`.  Training
is distributed by Spark ML; scoring takes batches of rows through the fitted
trees, and a row's score depends only on its own inputs.

Two models are provided.  The lead model uses six standardised numerics and
five one-hot categories (200 trees, depth at most 10, at least 5 rows per
leaf, classes weighted to balance) on a 60/20/20 stratified split.  The
engagement model uses five raw numerics (100 trees, depth at most 10) on an
80/20 split.  Spark's forest caps depth at 30 and draws split thresholds
from at most ``maxBins`` candidates, so scores differ from other tree
learners while the quality targets hold.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.nulls import all_present
from ..operators.base import spread
from ..operators.scoring import PROBA, roc_auc
from ..schema import ENGAGEMENT_INPUTS, LABEL, LEAD_CATEGORICAL, LEAD_NUMERIC
from ..session import work_path
from .batch_scoring import probability, read_trees
from .features import FeatureLayout, fit_layout
from .split import SEED, assign_split, with_class_weight


@dataclass(frozen=True)
class ForestParams:
    num_trees: int
    max_depth: int
    min_leaf: int = 1
    seed: int = SEED
    max_bins: int = 32
    # Node statistics gathered per pass over the data: more nodes per pass
    # means fewer passes.  Node ids are cached between passes instead of
    # shipping the growing trees to every task.
    max_memory_mb: int = 1024
    cache_node_ids: bool = True

    def classifier(self, features: int) -> RandomForestClassifier:
        """The untrained forest for that many features."""
        return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                      numTrees=self.num_trees, maxDepth=self.max_depth,
                                      minInstancesPerNode=self.min_leaf, maxBins=self.max_bins,
                                      featureSubsetStrategy=str(max(1, math.isqrt(features))), seed=self.seed,
                                      maxMemoryInMB=self.max_memory_mb, cacheNodeIds=self.cache_node_ids)


@dataclass(frozen=True)
class BoostedParams:
    """Gradient-boosted trees: each round fits a shallow tree to what the earlier ones miss."""

    rounds: int = 30
    max_depth: int = 4
    step: float = 0.2
    seed: int = SEED

    def classifier(self, features: int) -> GBTClassifier:
        """The untrained boosted trees; every tree may use all features."""
        return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=self.rounds,
                             maxDepth=self.max_depth, stepSize=self.step, seed=self.seed)


LEAD_PARAMS = ForestParams(num_trees=200, max_depth=10, min_leaf=5)
ENGAGEMENT_PARAMS = ForestParams(num_trees=100, max_depth=10)
LEAD_PARTS = (("test", 0.2), ("validation", 0.2))
ENGAGEMENT_PARTS = (("test", 0.2),)


@dataclass
class ForestScorer:
    """A fitted pipeline, the frozen layout it was fitted with and, once saved, the folder of its last stage."""

    pipeline: PipelineModel
    layout: FeatureLayout
    saved: str | None = None

    @property
    def inputs(self) -> list[str]:
        return list(self.layout.numeric) + list(self.layout.categorical)

    def scorable(self, df: DataFrame) -> DataFrame:
        """Rows with every model input present (NaN counts as missing)."""
        return df.where(all_present(df, self.inputs))

    @cached_property
    def _forest_probability(self):
        """The forest's probability as a function of columns; its nodes are read from where Spark ML saves them."""
        spark = SparkSession.getActiveSession()
        if self.saved is None:
            self.saved = work_path(spark, "models", "forests", uuid.uuid4().hex)
            self.pipeline.stages[-1].write().save(self.saved)
        indicators = [len(self.layout.categorical[c]) - 1 for c in self.layout.encoded()]
        return probability(read_trees(spark.read.parquet(f"{self.saved}/data"), len(self.layout.numeric), indicators))

    def _scored(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """``df`` with the model's columns, and the positive-class probability over them."""
        if not isinstance(self.pipeline.stages[-1], RandomForestClassificationModel):
            return self.pipeline.transform(df), vector_to_array(F.col("probability"))[1]
        places = [f"_place{i}" for i in range(len(self.layout.encoded()))]
        return PipelineModel(self.pipeline.stages[:-1]).transform(df), self._forest_probability(*self.layout.slots(), *places)

    def score(self, df: DataFrame, name: str = PROBA, neutralize=()) -> DataFrame:
        """``df``'s scorable rows with the positive-class probability added.

        ``neutralize`` lists categories that the model sees as their baseline
        level; the output keeps their original values.
        """
        cols = df.columns
        feed = spread(self.scorable(df))
        for c in neutralize:
            feed = feed.withColumn(f"_orig_{c}", F.col(c)).withColumn(c, F.lit(self.layout.categorical[c][0]))
        out, proba = self._scored(feed)
        keep = [F.col(f"_orig_{c}").alias(c) if c in neutralize else F.col(c) for c in cols]
        return out.select(*keep, proba.alias(name))

    def score_keep_all(self, df: DataFrame, name: str = PROBA) -> DataFrame:
        """Every row of ``df``; the probability is null where an input is missing.

        Rows with a missing input are fed placeholder inputs (0, or the
        baseline level) so the per-row transform runs, and their score is
        nulled afterwards.
        """
        cols = df.columns
        ok = all_present(df, self.inputs)
        safe = spread(df).withColumn("_ok", ok)
        for c in self.inputs:
            placeholder = (F.lit(0).cast(df.schema[c].dataType) if c in self.layout.numeric
                           else F.lit(self.layout.categorical[c][0]))
            safe = safe.withColumn(c, F.when(F.col("_ok"), F.col(c)).otherwise(placeholder))
        out, proba = self._scored(safe)
        return out.select(*[F.col(c) for c in cols], F.when(F.col("_ok"), proba).alias(name))

    def feature_importance(self) -> list[tuple[str, float]]:
        """(feature name, impurity importance) in layout order; importances sum to 1."""
        forest = self.pipeline.stages[-1]
        imp = forest.featureImportances.toArray()
        return list(zip(self.layout.names(), [float(v) for v in imp]))


def _pipeline(layout: FeatureLayout, params: ForestParams | BoostedParams, scaled: bool) -> Pipeline:
    """Numerics, then one sparse vector of indicators per category, whatever its number of levels.

    The lookup knows every level but the first; that one and unseen levels
    share its last place, which the encoder leaves out.
    """
    encoded = layout.encoded()
    places, flags = ([f"_{kind}{i}" for i in range(len(encoded))] for kind in ("place", "flags"))
    lookup = [
        *(StringIndexerModel.from_labels(layout.categorical[c][1:], inputCol=c, outputCol=place, handleInvalid="keep")
          for c, place in zip(encoded, places)),
        OneHotEncoder(inputCols=places, outputCols=flags),
    ] if encoded else []
    return Pipeline(stages=[
        SQLTransformer(statement=layout.sql(scaled)),
        *lookup,
        VectorAssembler(inputCols=[*layout.slots(), *flags], outputCol="features"),
        params.classifier(len(layout.names())),
    ])


def labelled_rows(df: DataFrame, inputs: list[str], label: str = LABEL) -> DataFrame:
    """Rows with the label and every input present."""
    return df.where(all_present(df, [label, *inputs]))


def fit_forest(train: DataFrame, layout: FeatureLayout, params: ForestParams | BoostedParams,
               label: str = LABEL, scaled: bool = True) -> ForestScorer:
    """Fit the pipeline on labelled rows with balancing weights."""
    prepared = with_class_weight(train, label).withColumn("label", F.col(label).cast("double"))
    prepared = prepared.select(*layout.numeric, *layout.categorical, "label", "weight")
    # Spark ML trains trees level by level with one pass over the data per
    # level; the passes run one task per input partition.  A table stored as
    # a few large row groups would train on a few cores, so spread the rows
    # over the cluster's default parallelism first.
    prepared = spread(prepared)
    model = _pipeline(layout, params, scaled).fit(prepared)
    return ForestScorer(model, layout)


def split_metrics(scored: DataFrame, split: str = "split", label: str = LABEL,
                  score: str = PROBA) -> DataFrame:
    """rows, positives, accuracy and roc_auc per split."""
    acc = scored.groupBy(split).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label)).alias("positives"),
        F.avg(((F.col(score) > 0.5) == F.col(label)).cast("double")).alias("accuracy"))
    auc = roc_auc(scored, score, label, group=split).select(split, "roc_auc")
    # Both sides have one row per split.
    return acc.join(F.broadcast(auc), split, "left")


def _evaluate(scorer: ForestScorer, split: DataFrame, label: str) -> DataFrame:
    """Per-split metrics, scoring every row once."""
    scored = scorer.score(split).select("split", label, PROBA).persist()
    try:
        metrics = split_metrics(scored, "split", label).cache()
        metrics.count()
    finally:
        scored.unpersist()
    return metrics


def train_lead_model(visits: DataFrame, params: ForestParams | BoostedParams = LEAD_PARAMS, parts=LEAD_PARTS,
                     key: str = "visit_id", label: str = LABEL, numeric=None,
                     categorical=None, evaluate: bool = True) -> tuple[ForestScorer, DataFrame | None]:
    """Fit the lead model and return it with per-split metrics (none without ``evaluate``).

    Rows need the label and every input; copies of a key share a split.
    Levels are frozen from all labelled complete rows, scaling statistics
    from the training rows only.  ``numeric`` and ``categorical`` replace the
    default inputs, for example to leave out inputs that describe the outcome.
    ``params`` also picks the kind of model: a forest or boosted trees.
    """
    numeric = list(numeric) if numeric is not None else LEAD_NUMERIC
    categorical = list(categorical) if categorical is not None else LEAD_CATEGORICAL
    inputs = numeric + categorical
    rows = labelled_rows(visits, inputs, label)
    rows = rows.select(key, label, *inputs)
    split = assign_split(rows, parts, "train", key, label).persist()
    try:
        train = split.where(F.col("split") == "train")
        layout = fit_layout(split, numeric, categorical, scale=True, scale_rows=train)
        scorer = fit_forest(train, layout, params, label)
        metrics = _evaluate(scorer, split, label) if evaluate else None
    finally:
        split.unpersist()
    return scorer, metrics


def train_engagement_model(visits: DataFrame, params: ForestParams = ENGAGEMENT_PARAMS,
                           parts=ENGAGEMENT_PARTS, key: str = "visit_id",
                           label: str = LABEL) -> tuple[ForestScorer, DataFrame]:
    """Fit the engagement model (five raw inputs) and return it with per-split metrics."""
    rows = labelled_rows(visits, ENGAGEMENT_INPUTS, label).select(key, label, *ENGAGEMENT_INPUTS)
    split = assign_split(rows, parts, "train", key, label).persist()
    try:
        train = split.where(F.col("split") == "train")
        layout = FeatureLayout(list(ENGAGEMENT_INPUTS), {}, None)
        scorer = fit_forest(train, layout, params, label, scaled=False)
        metrics = _evaluate(scorer, split, label)
    finally:
        split.unpersist()
    return scorer, metrics


def save_scorer(scorer: ForestScorer, path: str) -> str:
    """Store the pipeline and its layout under ``path`` (a new folder)."""
    spark = SparkSession.getActiveSession()
    scorer.pipeline.write().save(f"{path}/pipeline")
    spark.createDataFrame([(scorer.layout.to_json(),)], "layout string") \
        .coalesce(1).write.mode("errorifexists").json(f"{path}/layout")
    return path


def load_scorer(spark: SparkSession, path: str) -> ForestScorer:
    """Restore a scorer written by :func:`save_scorer`."""
    pipeline = PipelineModel.load(f"{path}/pipeline")
    layout = FeatureLayout.from_json(spark.read.json(f"{path}/layout").first()["layout"])
    # Spark ML names a stage's folder after its place and its uid.
    return ForestScorer(pipeline, layout, f"{path}/pipeline/stages/*_{pipeline.stages[-1].uid}")
