"""Classifier fitting, scoring rules, the model store and validation arithmetic."""

import pytest
from pyspark.sql import functions as F

from clicksift.config import FEATURES, effective_parameters
from clicksift.ml.model import ClickModel
from clicksift.ml.store import REPLACED, SKIPPED, WRITTEN, ModelStore
from clicksift.operators.classifiers import fit_classifier
from clicksift.operators.features import feature_columns
from clicksift.plans import training as job
from clicksift.plans.catalog import ClickTables

SMALL = {"RF": {"numTrees": 4, "maxDepth": 6}, "GBDT": {"numIterations": 8},
         "LRsgd": {"iterations": 8}, "SVM": {"iterations": 8}, "LRlbfgs": {}}


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    tables = ClickTables(spark, small_dir)
    centres = tables.saved_centres()
    rows = job.prepare_rows(tables.training_clicks("drop").frame, centres)
    return rows, centres


@pytest.mark.parametrize("name", ["RF", "GBDT", "LRsgd", "LRlbfgs", "SVM"])
def test_save_and_load_keep_predictions(spark, prepared, scratch, name):
    rows, centres = prepared
    model = fit_classifier(rows, name, feature_columns(True), centres, overrides=SMALL[name])
    store = ModelStore(spark, scratch)
    assert store.save_model(model) == WRITTEN
    loaded = store.load_model(name)
    assert loaded.clustering and loaded.features == model.features
    both = loaded.predict(model.predict(rows, "before"), "after")
    assert both.filter(F.col("before") != F.col("after")).count() == 0
    assert {r[0] for r in both.select("after").distinct().collect()} <= {0, 1}


def test_forest_is_a_hard_vote_with_ties_to_zero(spark, prepared):
    rows, centres = prepared
    model = fit_classifier(rows, "RF", feature_columns(True), centres, overrides={"numTrees": 4, "maxDepth": 4})
    scored = model.predict(rows).collect()
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=feature_columns(True), outputCol="v").transform(
        model.with_segment(rows))
    votes = None
    for i, tree in enumerate(model.ensemble.trees):
        t = tree.copy()
        t.setFeaturesCol("v").setPredictionCol(f"p{i}").setRawPredictionCol("").setProbabilityCol("")
        vec = t.transform(vec)
        votes = F.col(f"p{i}") if votes is None else votes + F.col(f"p{i}")
    manual = {tuple(r[:8]): r["votes"] for r in vec.select(*FEATURES, "is_attributed", votes.alias("votes")).collect()}
    for r in scored:
        v = manual[tuple(r[c] for c in list(FEATURES) + ["is_attributed"])]
        assert r["result"] == (1 if v > 2 else 0)


def test_boosted_trees_predict_sign_of_sum(spark, prepared):
    rows, centres = prepared
    model = fit_classifier(rows, "GBDT", feature_columns(True), centres, overrides={"numIterations": 5})
    from pyspark.ml.feature import VectorAssembler
    vec = VectorAssembler(inputCols=feature_columns(True), outputCol="v").transform(model.with_segment(rows))
    gbt = model.ensemble.copy()
    gbt.setFeaturesCol("v").setPredictionCol("s")
    summed = gbt.transform(vec).select(*FEATURES, "is_attributed", "s")
    joined = summed.join(model.predict(rows), list(FEATURES) + ["is_attributed"])
    assert joined.filter((F.col("s") > 0).cast("int") != F.col("result")).count() == 0


def test_store_never_replaces_without_overwrite(spark, scratch):
    first = ClickModel("SVM", list(FEATURES), {}, None, [1.0] * 7)
    second = ClickModel("SVM", list(FEATURES), {}, None, [2.0] * 7)
    store = ModelStore(spark, scratch)
    assert store.save_model(first) == WRITTEN
    assert store.save_model(second) == SKIPPED
    assert store.load_model("SVM").weights == [1.0] * 7
    assert store.save_model(second, overwrite=True) == REPLACED
    assert store.load_model("SVM").weights == [2.0] * 7


def test_unknown_names_and_fold_counts_fail_before_work(spark):
    with pytest.raises(ValueError):
        job.train(spark, None, model_name="XGB")
    with pytest.raises(ValueError):
        job.train(spark, None, model_name="lrlbfgs")
    with pytest.raises(ValueError):
        job.train(spark, None, folds_to_run=6)


def test_overrides_keep_only_known_names():
    params = effective_parameters("LRlbfgs", '{"regParam": 0.01, "bogus": 1}')
    assert params == {"iterations": 100, "regParam": 0.01, "regType": "l2"}
