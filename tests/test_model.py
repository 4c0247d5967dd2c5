"""Feature layout, stratified splits and the forests."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from leadlens.model import features, split
from leadlens.model.batch_scoring import Tree, positive_share
from leadlens.model.forest import ForestParams, load_scorer, save_scorer, train_engagement_model, train_lead_model
from leadlens.sources.tables import read_visits


def test_one_hot_and_align_freeze_levels(spark):
    fit = spark.createDataFrame([("a",), ("b",), ("c",)], "cat string")
    layout = features.fit_layout(fit, [], ["cat"], scale=False)
    assert layout.names() == ["cat_b", "cat_c"]
    new = spark.createDataFrame([(1, "a"), (2, "c"), (3, "z"), (4, None)], "k long, cat string")
    got = {r.k: r.features for r in features.feature_array(new, layout).collect()}
    assert got == {1: [0.0, 0.0], 2: [0.0, 1.0], 3: [0.0, 0.0], 4: [0.0, 0.0]}
    ones = {r.k: r.ones for r in features.one_hot_ones(new, layout).collect()}
    assert ones == {1: [], 2: ["cat_c"], 3: [], 4: []}


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    layout = features.fit_layout(df, ["x"], [], scale=True)
    got = sorted(r.z_x for r in features.standardize(df, layout).collect())
    assert got == pytest.approx([-1.2247448713915890, 0.0, 1.2247448713915890])
    const = spark.createDataFrame([(4,), (4,)], "x int")
    assert features.fit_layout(const, ["x"], [], scale=True).stats["x"] == (4.0, 1.0)


def test_stratified_split_sizes_weights_and_repeatability(spark):
    rows = [(i, i < 20) for i in range(100)] + [(5, True)]  # key 5 repeated
    df = spark.createDataFrame(rows, "visit_id long, conversion boolean")
    s = split.assign_split(df, (("test", 0.2),), "train")
    test = s.where("split = 'test'").select("visit_id", "conversion").distinct().collect()
    assert sum(r.conversion for r in test) == 4 and sum(not r.conversion for r in test) == 16
    assert s.groupBy("visit_id").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0
    again = split.assign_split(df.repartition(7), (("test", 0.2),), "train")
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))
    w = {r.conversion: r.weight for r in split.class_weights(df.where("visit_id != 5 or conversion")
                                                              .dropDuplicates(["visit_id"])).collect()}
    assert w == {False: 0.625, True: 2.5}


def test_three_way_split_is_disjoint_and_exhaustive(spark):
    df = spark.range(1000).select(F.col("id").alias("visit_id"), (F.col("id") % 3 == 0).alias("conversion"))
    s = split.assign_split(df, (("test", 0.2), ("validation", 0.2)), "train")
    counts = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert sum(counts.values()) == 1000
    assert abs(counts["test"] - 200) <= 2 and abs(counts["validation"] - 200) <= 2


@pytest.fixture(scope="module")
def lead(spark, sf001):
    return train_lead_model(read_visits(spark, sf001), ForestParams(num_trees=40, max_depth=8, min_leaf=5))


def test_lead_model_quality_and_scores(spark, sf001, lead, scratch):
    scorer, metrics = lead
    m = {r.split: r for r in metrics.collect()}
    assert set(m) == {"train", "validation", "test"}
    assert m["test"].accuracy > 0.70 and m["test"].roc_auc > 0.75
    visits = read_visits(spark, sf001)
    scored = scorer.score(visits)
    stats = scored.agg(F.min("conversion_proba"), F.max("conversion_proba"), F.count("*")).first()
    assert 0.0 <= stats[0] and stats[1] <= 1.0 and stats[2] > 0
    imp = scorer.feature_importance()
    assert sum(v for _, v in imp) == pytest.approx(1.0) and min(v for _, v in imp) >= 0
    copy = load_scorer(spark, save_scorer(scorer, f"{scratch}/model"))
    both = copy.score(scorer.score(visits, "a"), "b")
    assert both.where("a != b").count() == 0
    # A row's score does not depend on the other rows scored with it.
    few = visits.orderBy("visit_id").limit(50)
    alone = {r.visit_id: r.conversion_proba for r in scorer.score(few).collect()}
    whole = {r.visit_id: r.conversion_proba for r in scored.join(few.select("visit_id"), "visit_id", "left_semi").collect()}
    assert alone == whole


def test_batches_walk_each_tree():
    # The root asks for a number above 0.5, its right child for place 2 of a category.
    inner = dict(column=np.array([0, 0, 1, 0, 0]), low=np.array([0.5, 0, 1.5, 0, 0]), high=np.array([np.inf, 0, 2.5, 0, 0]))
    tree = Tree(**inner, below=np.array([1, 2, 1, 1, 3, 4, 3, 3, 4, 4]), negative=np.array([0, 1, 0, 0.75, 0.5]),
                positive=np.array([0, 0, 0, 0.25, 0.5]), depth=2)
    rows = np.array([[0.5, 2.0], [0.6, 1.0], [0.6, 2.0], [9.0, 3.0]])
    assert positive_share(rows, [tree, tree]).tolist() == [0.0, 0.25, 0.5, 0.25]


def test_scores_are_those_of_the_fitted_forest(spark, sf001, lead):
    scorer, _ = lead
    visits = scorer.scorable(read_visits(spark, sf001)).limit(3000)
    visits = visits.withColumn("sales_rep", F.when(F.col("visit_id") % 5 == 0, "unseen").otherwise(F.col("sales_rep"))).localCheckpoint()
    expected = scorer.pipeline.transform(visits).select("visit_id", vector_to_array("probability")[1])
    for scored in (scorer.score(visits), scorer.score_keep_all(visits)):
        assert sorted(map(tuple, scored.select("visit_id", "conversion_proba").collect())) == sorted(map(tuple, expected.collect()))


def test_a_filter_on_the_score_does_not_score_twice(spark, sf001, lead):
    scorer, _ = lead
    likely = scorer.score(read_visits(spark, sf001)).where("conversion_proba > 0.6")
    plan = likely._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and likely.count() > 0


def test_engagement_model_passes_limits(spark, sf001):
    _, metrics = train_engagement_model(read_visits(spark, sf001), ForestParams(num_trees=30, max_depth=10))
    t = metrics.where("split = 'test'").first()
    assert t.accuracy > 0.70 and t.roc_auc > 0.75


def test_neutralized_category_keeps_its_values(spark, sf001, lead):
    scorer, _ = lead
    visits = read_visits(spark, sf001).limit(200)
    out = scorer.score(visits, neutralize=["sales_rep"])
    assert out.columns == visits.columns + ["conversion_proba"]
    base = scorer.layout.categorical["sales_rep"][0]
    as_base = scorer.score(visits.where("sales_rep IS NOT NULL").withColumn("sales_rep", F.lit(base)))
    a = {r.visit_id: r.conversion_proba for r in out.collect()}
    b = {r.visit_id: r.conversion_proba for r in as_base.collect()}
    assert a == b
    assert {r.sales_rep for r in out.collect()} == {r.sales_rep for r in scorer.scorable(visits).collect()}


def test_training_with_thousands_of_levels(spark, scratch):
    rep = F.format_string("rep%04d", F.col("id") % 5000)
    visits = spark.range(8000).select(F.col("id").alias("visit_id"), (F.col("id") % 5000 < 1500).alias("conversion"),
                                      (F.col("id") % 7).cast("double").alias("x"), rep.alias("sales_rep"))
    scorer, metrics = train_lead_model(visits, ForestParams(num_trees=3, max_depth=3), numeric=["x"], categorical=["sales_rep"], evaluate=False)
    assert metrics is None and len(scorer.feature_importance()) == 5000
    # One column for the number, one place and one sparse vector for the category.
    assert len(scorer.pipeline.transform(visits.limit(1)).columns) < 15
    copy = load_scorer(spark, save_scorer(scorer, f"{scratch}/model"))
    new = spark.createDataFrame([(1, 3.0, "rep0000"), (2, 3.0, "unseen"), (3, 3.0, "rep4999")], "visit_id long, x double, sales_rep string")
    scores = {r.visit_id: r.conversion_proba for r in copy.score(new).collect()}
    assert len(scores) == 3 and scores[1] == scores[2]
