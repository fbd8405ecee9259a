"""Fitting the five classifiers on training rows.

Rows carry the feature columns in model order and the 0/1 label. The
fitted result is a ``ClickModel``; scoring rules follow the original
library behaviour of each model:

* ``LRlbfgs``: logistic regression without intercept, quasi-Newton solver
  (Spark ML ``LogisticRegression`` with ``fitIntercept=False``);
* ``LRsgd`` / ``SVM``: gradient descent on logistic / hinge loss
  (see ``gradient``), no intercept;
* ``RF``: Spark ML random forest, scored by hard majority vote;
* ``GBDT``: boosted regression trees on labels mapped to -1/+1 with
  squared-error loss, class 1 when the weighted tree sum is above 0.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.config import FOREST_SEED, LABEL, check_model_name, effective_parameters
from clicksift.ml.model import ClickModel
from clicksift.ml.stages import BoostedTreesModel
from clicksift.functions.forest import share_forest
from clicksift.operators.binned_rows import feature_cuts
from clicksift.operators.boosted_trees import fit_boosted_trees
from clicksift.operators.forest_branches import grow_branches
from clicksift.operators.gradient import DescentSpec, gradient_descent_many
from clicksift.operators.segments import Centre
from clicksift.session import scratch_path

_VEC = "_features_vec"
_Y = "_label"

# Tree settings the original library leaves at its defaults.
TREE_MAX_BINS = 32
BOOSTED_TREE_DEPTH = 3
# Levels of a forest that are grown by passes over all rows; deeper ones are grown branch by branch.
SHARED_DEPTH = 8

# Models fitted by gradient descent, which can share passes over the data.
DESCENT_MODELS = ("LRsgd", "SVM")


def descent_spec(model_name: str, features: list[str], params: dict,
                 row_filter: str | None = None) -> DescentSpec:
    """Gradient-descent settings of an ``LRsgd`` or ``SVM`` fit."""
    return DescentSpec(
        list(features), "logistic" if model_name == "LRsgd" else "hinge",
        iterations=int(params["iterations"]), step=float(params["step"]),
        reg_param=float(params["regParam"]), reg_type=params.get("regType"),
        mini_batch_fraction=float(params.get("miniBatchFraction", 1.0)), row_filter=row_filter)


@dataclass
class FitRequest:
    """One classifier to fit on the rows selected by ``row_filter``, a SQL
    condition (all rows if None)."""

    model_name: str
    features: list[str]
    params: dict
    centres: list[Centre] | None = None
    row_filter: str | None = None


def fit_all(rows: DataFrame, requests: list[FitRequest], parallel_fits: int = 4) -> list[ClickModel]:
    """Fit every request; gradient-descent fits share one pass per iteration.

    The gradient-descent lockstep and each tree or quasi-Newton fit are
    independent Spark jobs, so up to ``parallel_fits`` of them are submitted
    at once from a small thread pool; each fit is seeded, so the models do
    not depend on the order in which they run. ``rows`` should be cached by
    the caller.
    """
    out: list[ClickModel | None] = [None] * len(requests)
    descent = [i for i, r in enumerate(requests) if r.model_name in DESCENT_MODELS]
    others = [i for i, r in enumerate(requests) if r.model_name not in DESCENT_MODELS]

    def fit_descent() -> None:
        specs = [descent_spec(requests[i].model_name, requests[i].features, requests[i].params,
                              requests[i].row_filter) for i in descent]
        for i, w in zip(descent, gradient_descent_many(rows, LABEL, specs)):
            r = requests[i]
            out[i] = ClickModel(r.model_name, r.features, r.params, r.centres, w)

    def fit_one(i: int) -> None:
        r = requests[i]
        subset = rows if r.row_filter is None else rows.filter(F.expr(r.row_filter))
        out[i] = fit_classifier(subset, r.model_name, r.features, r.centres, params=r.params)

    tasks = ([fit_descent] if descent else []) + [lambda i=i: fit_one(i) for i in others]
    if parallel_fits <= 1 or len(tasks) <= 1:
        for task in tasks:
            task()
        return out
    with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()
    return out


def _check_categorical(params: dict) -> None:
    if params.get("categoricalFeaturesInfo"):
        raise ValueError("categorical features are not supported; every feature is continuous")


def _assembled(rows: DataFrame, features: list[str]) -> DataFrame:
    vec = VectorAssembler(inputCols=features, outputCol=_VEC).transform(rows)
    return vec.select(_VEC, F.col(LABEL).cast("double").alias(_Y))


def _deep_forest(rows: DataFrame, features: list[str], params: dict, centres: list[Centre] | None) -> ClickModel:
    """A forest whose upper levels come from Spark ML and whose branches are grown by one task each.

    The variance of labels 0 and 1 is half their Gini impurity, so a regression forest splits alike.
    Unlike a classifier, it keeps splits whose sides have the same majority, below which classes may differ.
    """
    spark = rows.sparkSession
    # Several even parts for each core: a few large ones would leave cores idle in every pass.
    rows = rows.select(*features, LABEL).repartition(3 * spark.sparkContext.defaultParallelism, *features)
    top = RandomForestRegressor(featuresCol=_VEC, labelCol=_Y, numTrees=int(params["numTrees"]), maxDepth=SHARED_DEPTH, seed=FOREST_SEED,
                                maxBins=TREE_MAX_BINS, featureSubsetStrategy="sqrt", cacheNodeIds=True, maxMemoryInMB=1024).fit(_assembled(rows, features))
    folder, branches = scratch_path(spark, "forest"), scratch_path(spark, "branches")
    top.write().save(folder)
    cuts = feature_cuts(rows, features)
    shared = share_forest(spark.read.parquet(f"{folder}/data"))
    grow_branches(rows, features, LABEL, shared, cuts, int(params["maxDepth"]) - SHARED_DEPTH, FOREST_SEED).write.parquet(branches)
    return ClickModel("RF", features, params, centres, ensemble=top, extra={"cuts": cuts}, branches=branches)


def fit_classifier(rows: DataFrame, model_name: str, features: list[str],
                   centres: list[Centre] | None = None, overrides: dict | str | None = None,
                   params: dict | None = None) -> ClickModel:
    """Fit ``model_name`` on ``rows`` (feature columns + label).

    ``params`` are the full effective parameters; when absent they are the
    defaults with ``overrides`` applied. Callers should cache ``rows``: the
    iterative solvers scan it many times.
    """
    check_model_name(model_name)
    if params is None:
        params = effective_parameters(model_name, overrides)
    if model_name in DESCENT_MODELS:
        weights = gradient_descent_many(rows, LABEL, [descent_spec(model_name, features, params)])[0]
        return ClickModel(model_name, features, params, centres, weights)
    data = _assembled(rows, features)
    if model_name == "LRlbfgs":
        reg_type = params.get("regType")
        elastic = {"l2": 0.0, "l1": 1.0}.get(reg_type, 0.0)
        reg = float(params["regParam"]) if reg_type in ("l1", "l2") else 0.0
        lr = LogisticRegression(featuresCol=_VEC, labelCol=_Y, maxIter=int(params["iterations"]),
                                regParam=reg, elasticNetParam=elastic, fitIntercept=False,
                                tol=1e-6, standardization=True, family="binomial")
        fitted = lr.fit(data)
        weights = [float(v) for v in fitted.coefficients.toArray()]
        return ClickModel(model_name, features, params, centres, weights)
    _check_categorical(params)
    if model_name == "RF" and int(params["maxDepth"]) > SHARED_DEPTH:
        return _deep_forest(rows, features, params, centres)
    if model_name == "RF":
        rf = RandomForestClassifier(featuresCol=_VEC, labelCol=_Y, numTrees=int(params["numTrees"]),
                                    maxDepth=int(params["maxDepth"]), seed=FOREST_SEED,
                                    impurity="gini", maxBins=TREE_MAX_BINS,
                                    featureSubsetStrategy="auto", cacheNodeIds=True,
                                    maxMemoryInMB=1024)
        return ClickModel(model_name, features, params, centres, ensemble=rf.fit(data))
    loss = params.get("loss", "leastSquaresError")
    if loss == "logLoss":
        gbt = GBTClassifier(featuresCol=_VEC, labelCol=_Y, maxIter=int(params["numIterations"]),
                            stepSize=float(params["learningRate"]), maxDepth=BOOSTED_TREE_DEPTH,
                            maxBins=TREE_MAX_BINS, lossType="logistic")
        return ClickModel(model_name, features, params, centres, ensemble=gbt.fit(data),
                          extra={"ensemble": "classifier"})
    if loss == "leastSquaresError":
        trees = fit_boosted_trees(rows, features, LABEL, int(params["numIterations"]), float(params["learningRate"]), BOOSTED_TREE_DEPTH)
        stage = BoostedTreesModel(trees=[[t.weight, t.split_features, t.thresholds, t.leaves] for t in trees])
        return ClickModel(model_name, features, params, centres, ensemble=stage, trees=trees)
    if loss != "leastAbsoluteError":
        raise ValueError(f"unknown boosted-tree loss {loss!r}")
    signed = data.withColumn(_Y, F.col(_Y) * 2.0 - 1.0)
    gbt = GBTRegressor(featuresCol=_VEC, labelCol=_Y, maxIter=int(params["numIterations"]),
                       stepSize=float(params["learningRate"]), maxDepth=BOOSTED_TREE_DEPTH,
                       maxBins=TREE_MAX_BINS, lossType="absolute")
    return ClickModel(model_name, features, params, centres, ensemble=gbt.fit(signed))
