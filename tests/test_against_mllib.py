"""Our classifiers against Spark's RDD-based trainers on the same rows.

The RDD-based trainers are used here only, as an independent statement of
what each model computes.
"""

import pytest
from pyspark.mllib.classification import LogisticRegressionWithLBFGS, LogisticRegressionWithSGD, SVMWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import GradientBoostedTrees, RandomForest

from clicksift.config import LABEL
from clicksift.operators.classifiers import fit_classifier
from clicksift.operators.features import feature_columns
from clicksift.plans import training as job
from clicksift.plans.catalog import ClickTables

FEATURES8 = feature_columns(True)


@pytest.fixture(scope="module")
def data(spark, small_dir):
    tables = ClickTables(spark, small_dir)
    centres = tables.saved_centres()
    rows = job.prepare_rows(tables.training_clicks("drop").frame, centres)
    ordered = rows.select(*FEATURES8, LABEL).coalesce(4).cache()
    points = ordered.rdd.map(lambda r: LabeledPoint(float(r[-1]), [float(v) for v in r[:-1]])).cache()
    local = ordered.collect()
    return ordered, points, local, centres


def predictions(model, rows):
    return [r["result"] for r in model.predict(rows).select(*FEATURES8, LABEL, "result").collect()]


def test_gradient_descent_logistic_weights(data):
    rows, points, _, centres = data
    ours = fit_classifier(rows, "LRsgd", FEATURES8, centres, overrides={"iterations": 5})
    theirs = LogisticRegressionWithSGD.train(points, iterations=5, step=0.1, miniBatchFraction=1.0,
                                             regParam=0.1, regType="l2", intercept=False)
    assert ours.weights == pytest.approx(list(theirs.weights), rel=1e-9)


def test_hinge_weights(data):
    rows, points, _, centres = data
    ours = fit_classifier(rows, "SVM", FEATURES8, centres, overrides={"iterations": 20})
    theirs = SVMWithSGD.train(points, iterations=20, step=0.1, regParam=0.01, miniBatchFraction=1.0,
                              regType="l2", intercept=False)
    assert ours.weights == pytest.approx(list(theirs.weights), rel=1e-9)


def test_quasi_newton_predictions(data):
    rows, points, local, centres = data
    ours = fit_classifier(rows, "LRlbfgs", FEATURES8, centres)
    theirs = LogisticRegressionWithLBFGS.train(points, iterations=100, regParam=0.0, regType="l2",
                                               intercept=False)
    mine = {tuple(r[:9]): r["result"] for r in ours.predict(rows).collect()}
    agree = sum(1 for r in local if mine[tuple(r)] == theirs.predict([float(v) for v in r[:8]]))
    assert agree / len(local) > 0.995


def test_forest_predictions(data):
    rows, points, local, centres = data
    ours = fit_classifier(rows, "RF", FEATURES8, centres, overrides={"numTrees": 6, "maxDepth": 6})
    theirs = RandomForest.trainClassifier(points, numClasses=2, categoricalFeaturesInfo={}, numTrees=6,
                                          maxDepth=6, seed=42)
    mine = {tuple(r[:9]): r["result"] for r in ours.predict(rows).collect()}
    theirs_pred = theirs.predict(points.map(lambda p: p.features)).collect()
    agree = sum(1 for r, p in zip(local, theirs_pred) if mine[tuple(r)] == int(p))
    assert agree / len(local) > 0.99


def test_boosted_tree_predictions(data):
    rows, points, local, centres = data
    ours = fit_classifier(rows, "GBDT", FEATURES8, centres, overrides={"numIterations": 10})
    theirs = GradientBoostedTrees.trainClassifier(points, categoricalFeaturesInfo={}, loss="leastSquaresError",
                                                  numIterations=10, learningRate=0.1, maxDepth=3)
    mine = {tuple(r[:9]): r["result"] for r in ours.predict(rows).collect()}
    theirs_pred = theirs.predict(points.map(lambda p: p.features)).collect()
    agree = sum(1 for r, p in zip(local, theirs_pred) if mine[tuple(r)] == int(p))
    assert agree == len(local)
