"""Jobs that fit, validate, store and compare the five classifiers.

Training rows are the distinct (seven features, label) rows of the click log
with a click time; the eighth feature is the stored time segment unless a
job turns the segment off. Folds are about equal in size and repeatable (see
``training.with_folds``). The table is cached once per job and shared by all
fits in it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.config import (DEFAULT_MODEL, FEATURES, LABEL, MODEL_NAMES, N_FOLDS, SEGMENT_COLUMN,
                              check_model_name, effective_parameters as model_parameters,
                              parameters_json)
from clicksift.ml.model import ClickModel
from clicksift.ml.store import NOT_SAVED, REPLACED, SKIPPED, WRITTEN, ModelStore
from clicksift.operators.classifiers import FitRequest, fit_all, fit_classifier
from clicksift.operators.evaluation import FoldScore, fold_requests, holdout_score, mean_accuracy, score_folds
from clicksift.operators.features import feature_columns, scoring_rows
from clicksift.operators.requests import checked_requests, effective_parameters_json
from clicksift.plans import training as job
from clicksift.plans.catalog import ClickTables
from clicksift.plans.scoring import score_clicks
from clicksift.session import scratch_path
from clicksift.sources import landing
from clicksift.sources.predictions import read_predictions_csv, write_predictions_csv

SCORE_SCHEMA = "model string, fold int, n bigint, n_correct bigint, accuracy double"
WEIGHT_SCHEMA = "index int, feature string, weight double"

def _segmented_rows(tables: ClickTables, folds: bool = False) -> tuple[DataFrame, list]:
    """Training rows with the saved segment and, if wanted, folds, cached; and the centres."""
    centres = tables.saved_centres()
    rows = job.prepare_rows(tables.training_clicks("drop").frame, centres, folds)
    return rows, centres


def _score_rows(model_name: str, scores: list[FoldScore]) -> list[tuple]:
    out = [(model_name, s.fold, s.n, s.n_correct, float(s.accuracy)) for s in scores]
    out.append((model_name, None, sum(s.n for s in scores), sum(s.n_correct for s in scores),
                float(mean_accuracy(scores))))
    return out


def holdout_accuracy(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL,
                     fold: int = 0) -> DataFrame:
    """Fit a named classifier on four folds and measure its accuracy on the fifth."""
    check_model_name(model_name)
    if not 0 <= fold < N_FOLDS:
        raise ValueError(f"fold must lie in 0-{N_FOLDS - 1}")
    tables = ClickTables(spark, data_dir)
    rows, centres = _segmented_rows(tables, folds=True)
    s = holdout_score(rows, fold, model_name, feature_columns(True), model_parameters(model_name), centres)
    rows.unpersist()
    return spark.createDataFrame([(model_name, s.fold, s.n, s.n_correct, float(s.accuracy))], SCORE_SCHEMA)


def cross_validate(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL,
                   folds_to_run: int = 1) -> DataFrame:
    """Evaluate a named classifier on the first k folds and average without weighting."""
    check_model_name(model_name)
    k = job.check_folds(folds_to_run)
    tables = ClickTables(spark, data_dir)
    rows, centres = _segmented_rows(tables, folds=True)
    scores = job.validate(rows, model_name, feature_columns(True), model_parameters(model_name), k, centres)
    rows.unpersist()
    return spark.createDataFrame(_score_rows(model_name, scores), SCORE_SCHEMA)


def _train(spark: SparkSession, clicks: DataFrame, store: ModelStore, clustering: bool,
           model_name: str = DEFAULT_MODEL) -> DataFrame:
    result = job.train(spark, clicks, store, model_name=model_name, clustering=clustering,
                       folds_to_run=1, save_model=True)
    return store.write_report(result.report)


def train_model(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The training job with its defaults: segment on, one fold, report and save LRlbfgs.

    The model store holds the saved centres, which are reused; the report is
    written as a JSON table in the store, one for each run.
    """
    tables = ClickTables(spark, data_dir)
    store = ModelStore(spark, store_root) if store_root else tables.seeded_store("train-store")
    return _train(spark, tables.training_clicks("drop").frame, store, True)


def train_model_no_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job on the seven raw features: no centres are read, fitted or saved."""
    tables = ClickTables(spark, data_dir)
    store = ModelStore(spark, scratch_path(spark, "train-store"))
    return _train(spark, tables.training_clicks("drop").frame, store, False)


def refit_and_save_model(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL,
                         overwrite: bool = False, store_root: str | None = None) -> DataFrame:
    """Refit a named classifier on all training rows and store it unless already stored."""
    check_model_name(model_name)
    tables = ClickTables(spark, data_dir)
    store = ModelStore(spark, store_root) if store_root else tables.seeded_store("refit-store")
    rows, centres = _segmented_rows(tables)
    n_rows = rows.count()
    action, accuracy, _ = job.refit_and_save(rows, store, model_name, feature_columns(True),
                                             centres, overwrite=overwrite)
    rows.unpersist()
    return spark.createDataFrame([(model_name, n_rows, action, accuracy)],
                                 "model_name string, n_rows bigint, action string, in_sample_accuracy double")


def _validated(rows: DataFrame, centres: list, folds: int, overrides: dict[str, dict]) -> list[tuple]:
    """Report entries of every classifier over the first ``folds`` folds; all fits share ``rows``."""
    features = feature_columns(True)
    requests = []
    for name in MODEL_NAMES:
        requests += fold_requests(name, features, model_parameters(name, overrides.get(name)), folds, centres)
    models = fit_all(rows, requests)
    entries = []
    for k, name in enumerate(MODEL_NAMES):
        fitted = models[k * folds:(k + 1) * folds]
        entries += job.report_entries(name, fitted[0].params, score_folds(rows, fitted, list(range(folds))))
    return entries


def _compare(spark: SparkSession, data_dir: str, folds: int, overrides: dict[str, dict] | None) -> DataFrame:
    rows, centres = _segmented_rows(ClickTables(spark, data_dir), folds=True)
    entries = _validated(rows, centres, folds, overrides or {})
    rows.unpersist()
    store = ModelStore(spark, scratch_path(spark, "model-comparison"))
    return store.write_report(spark.createDataFrame(entries, job.REPORT_SCHEMA))


def compare_models(spark: SparkSession, data_dir: str, overrides: dict[str, dict] | None = None) -> DataFrame:
    """All five classifiers, segment on, validated on one shared fold.

    ``overrides`` may change the default settings by model name.
    """
    return _compare(spark, data_dir, 1, overrides)


def cross_validate_all_models(spark: SparkSession, data_dir: str,
                              overrides: dict[str, dict] | None = None) -> DataFrame:
    """All five classifiers on all five folds with their mean accuracy: a comparison on every training row.

    The written report also holds each model's parameters.
    """
    return _compare(spark, data_dir, N_FOLDS, overrides).drop("params")


def tune_model(spark: SparkSession, data_dir: str, model_name: str = "RF",
               candidates: Sequence[dict | None] = (None, {"numTrees": 10}, {"maxDepth": 10}),
               store_root: str | None = None, overwrite: bool = False) -> DataFrame:
    """Validate parameter settings on the same five folds; refit the most accurate one and store it.

    Each candidate is a set of overrides of the defaults; the first wins a tie. A model already
    stored under the name stays unless ``overwrite`` is set.
    """
    check_model_name(model_name)
    tried = [model_parameters(model_name, c) for c in candidates]
    tables = ClickTables(spark, data_dir)
    store = ModelStore(spark, store_root or scratch_path(spark, "tuned-store"))
    rows, centres = _segmented_rows(tables, folds=True)
    features = feature_columns(True)
    # One candidate at a time, so that only five fitted models are held at once.
    scores = [job.validate(rows, model_name, features, params, N_FOLDS, centres) for params in tried]
    means = [mean_accuracy(s) for s in scores]
    best = means.index(max(means))
    if overwrite or not store.has_model(model_name):
        store.save_model(fit_classifier(rows, model_name, features, centres, params=tried[best]), overwrite)
    rows.unpersist()
    out = [(i, parameters_json(params), sum(f.n for f in s), sum(f.n_correct for f in s), float(mean), i == best)
           for i, (params, s, mean) in enumerate(zip(tried, scores, means))]
    return spark.createDataFrame(
        out, "candidate int, params string, n bigint, n_correct bigint, accuracy double, chosen boolean")


# -- requested runs ---------------------------------------------------------

def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested run with its fold count, whether it is valid and why not."""
    return checked_requests(ClickTables(spark, data_dir).table("training_runs")).select(
        "run_id", "model_name", "folds", "valid", "reason")


def _valid_requests(tables: ClickTables) -> DataFrame:
    runs = checked_requests(tables.table("training_runs")).filter("valid")
    return runs.withColumn("params", effective_parameters_json(F.col("model_name"), F.col("params")))


def _valid_runs(tables: ClickTables) -> list[dict]:
    """The valid runs in order; each stands for fits that the driver has to start."""
    return [{**r.asDict(), "effective": json.loads(r["params"])}
            for r in _valid_requests(tables).orderBy("run_id").collect()]


def effective_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid run's full parameter set: the defaults with known overrides applied."""
    return _valid_requests(ClickTables(spark, data_dir)).select("run_id", "model_name", "params")


def _plan_actions(store: ModelStore, runs: list[dict]) -> list[str]:
    """Save action of each run, in run order, without fitting anything.

    The store's state is followed run by run: a name becomes present once a
    run writes it.
    """
    present = {name: store.has_model(name) for name in {r["model_name"] for r in runs}}
    actions = []
    for run in runs:
        name = run["model_name"]
        if not run["save_model"]:
            actions.append(NOT_SAVED)
        elif present[name] and not run["overwrite"]:
            actions.append(SKIPPED)
        else:
            actions.append(REPLACED if present[name] else WRITTEN)
            present[name] = True
    return actions


def _run_features(run: dict, centres) -> tuple[list[str], list | None]:
    clustering = bool(run["clustering"])
    return feature_columns(clustering), centres if clustering else None


def _execute_runs(spark: SparkSession, tables: ClickTables, store: ModelStore, runs: list[dict],
                  validate_runs: bool) -> tuple[list[str], list[tuple]]:
    """Validate (optionally), fit on all rows and store every run as it asks; all fits share one table.

    Gradient-descent fits of every run and fold advance together, one pass
    over the table per iteration; other models are fitted one by one.
    """
    actions = _plan_actions(store, runs)
    if not runs:
        return actions, []
    rows, centres = _segmented_rows(tables, folds=validate_runs)
    requests, slots = [], []
    for k, run in enumerate(runs):
        features, run_centres = _run_features(run, centres)
        if validate_runs:
            for i in range(run["folds"]):
                requests.append(FitRequest(run["model_name"], features, run["effective"], run_centres,
                                           f"fold <> {i}"))
                slots.append((k, i))
        requests.append(FitRequest(run["model_name"], features, run["effective"], run_centres))
        slots.append((k, None))
    models = fit_all(rows, requests)
    entries = []
    for k, run in enumerate(runs):
        fold_models = [(i, m) for (j, i), m in zip(slots, models) if j == k and i is not None]
        if fold_models:
            scores = score_folds(rows, [m for _, m in fold_models], [i for i, _ in fold_models])
            entries += [(run["run_id"], *e) for e in job.report_entries(run["model_name"], run["effective"], scores)]
        if actions[k] in (WRITTEN, REPLACED):
            final = models[slots.index((k, None))]
            if final.clustering and not store.has_centres():
                store.save_centres(centres)
            store.save_model(final, overwrite=actions[k] == REPLACED)
    rows.unpersist()
    return actions, entries


def save_model_if_absent(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Requested runs in order against an empty store: not_saved, written, replaced or skipped."""
    tables = ClickTables(spark, data_dir)
    runs = _valid_runs(tables)
    store = ModelStore(spark, store_root or scratch_path(spark, "request-store"))
    actions, _ = _execute_runs(spark, tables, store, runs, validate_runs=False)
    out = [(run["run_id"], run["model_name"], action) for run, action in zip(runs, actions)]
    return spark.createDataFrame(out, "run_id int, model_name string, action string")


def run_training_requests(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Every valid requested run: its validation rows and summary, one combined report.

    Runs share one cached training table and one set of folds; models are
    stored as in ``save_model_if_absent``. The report is written as a table.
    """
    tables = ClickTables(spark, data_dir)
    runs = _valid_runs(tables)
    store = ModelStore(spark, store_root or scratch_path(spark, "request-store"))
    _, entries = _execute_runs(spark, tables, store, runs, validate_runs=True)
    schema = "run_id int, " + job.REPORT_SCHEMA
    return store.write_report(spark.createDataFrame(entries, schema))


# -- upload-folder training and train-then-score -----------------------------

def train_from_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default training job on every labelled upload read together."""
    tables = ClickTables(spark, data_dir)
    lines = tables.table("landed_lines")
    headers = landing.landed_headers(lines)
    clicks = landing.labelled_clicks(landing.classified_lines(lines, headers), headers)
    store = tables.seeded_store("chunk-store")
    return _train(spark, clicks.drop("file_name", "line_no"), store, True)


def train_and_score_test(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Fit LRlbfgs on all training rows, store it, then score the clicks to score with it."""
    tables = ClickTables(spark, data_dir)
    store = tables.seeded_store("train-score-store")
    rows, centres = _segmented_rows(tables)
    job.refit_and_save(rows, store, DEFAULT_MODEL, feature_columns(True), centres)
    rows.unpersist()
    model = store.load_model(DEFAULT_MODEL)
    predictions = score_clicks(tables.scoring_clicks("drop").frame, model)
    output_path = output_path or scratch_path(spark, "predictions")
    write_predictions_csv(predictions, output_path, replace=True)
    return read_predictions_csv(spark, output_path)


# -- single fits ---------------------------------------------------------------

def _weights_frame(spark: SparkSession, model: ClickModel) -> DataFrame:
    return spark.createDataFrame(
        [(i, f, float(w)) for i, (f, w) in enumerate(zip(model.features, model.weights))], WEIGHT_SCHEMA)


def _fit_on_all(tables: ClickTables, model_name: str, overrides: dict | None = None):
    rows, centres = _segmented_rows(tables)
    model = fit_classifier(rows, model_name, feature_columns(True), centres, overrides=overrides)
    return rows, model


def fit_lr_sgd(spark: SparkSession, data_dir: str, iterations: int = 100) -> DataFrame:
    """Logistic weights by full-batch gradient descent (L2 0.1, step 0.1, no intercept).

    Raw codes make late iterations sensitive to summation order: after the
    first few, the last digits differ with the partitioning.
    """
    tables = ClickTables(spark, data_dir)
    rows, model = _fit_on_all(tables, "LRsgd", {"iterations": iterations})
    rows.unpersist()
    return _weights_frame(spark, model)


def fit_svm_sgd(spark: SparkSession, data_dir: str, iterations: int = 100) -> DataFrame:
    """Linear SVM weights by full-batch subgradient descent on hinge loss (L2 0.01)."""
    tables = ClickTables(spark, data_dir)
    rows, model = _fit_on_all(tables, "SVM", {"iterations": iterations})
    rows.unpersist()
    return _weights_frame(spark, model)


def fit_lr_sgd_minibatch(spark: SparkSession, data_dir: str, fraction: float = 0.5) -> DataFrame:
    """Logistic and SVM weights by gradient descent on a seeded random share of rows per iteration.

    Both models keep their default settings apart from ``miniBatchFraction``
    and advance together, one pass over the training table per iteration.
    """
    tables = ClickTables(spark, data_dir)
    rows, centres = _segmented_rows(tables)
    features = feature_columns(True)
    names = ["LRsgd", "SVM"]
    models = fit_all(rows, [FitRequest(name, features, model_parameters(name, {"miniBatchFraction": fraction}),
                                       centres) for name in names])
    rows.unpersist()
    out = [(m.model_name, i, f, float(w)) for m in models for i, (f, w) in enumerate(zip(m.features, m.weights))]
    return spark.createDataFrame(out, "model_name string, " + WEIGHT_SCHEMA)


def fit_lr_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression without intercept, by a quasi-Newton solver."""
    tables = ClickTables(spark, data_dir)
    rows, model = _fit_on_all(tables, "LRlbfgs")
    rows.unpersist()
    return _weights_frame(spark, model)


def _in_sample(tables: ClickTables, model_name: str, overrides: dict | None) -> DataFrame:
    rows, model = _fit_on_all(tables, model_name, overrides)
    rows.unpersist()
    return model.predict(rows).select(*FEATURES, LABEL, SEGMENT_COLUMN, "result")


def fit_random_forest(spark: SparkSession, data_dir: str, overrides: dict | None = None) -> DataFrame:
    """Random forest (20 trees, depth 30, seed 42) with its in-sample hard-vote predictions."""
    return _in_sample(ClickTables(spark, data_dir), "RF", overrides)


def fit_boosted_trees(spark: SparkSession, data_dir: str, overrides: dict | None = None) -> DataFrame:
    """Boosted regression trees on -1/+1 labels with their in-sample predictions."""
    return _in_sample(ClickTables(spark, data_dir), "GBDT", overrides)


def _score_test(tables: ClickTables, model_name: str, overrides: dict | None) -> DataFrame:
    rows, model = _fit_on_all(tables, model_name, overrides)
    store = ModelStore(tables.spark, scratch_path(tables.spark, "tree-store"))
    store.save_model(model)
    rows.unpersist()
    loaded = store.load_model(model_name)
    return score_clicks(tables.scoring_clicks("drop").frame, loaded, row_index=False)


def score_random_forest(spark: SparkSession, data_dir: str, overrides: dict | None = None) -> DataFrame:
    """Distinct clicks to score, by hard majority vote of a forest fitted on all training rows."""
    return _score_test(ClickTables(spark, data_dir), "RF", overrides)


def score_boosted_trees(spark: SparkSession, data_dir: str, overrides: dict | None = None) -> DataFrame:
    """Distinct clicks to score, by the boosted-tree model fitted on all training rows."""
    return _score_test(ClickTables(spark, data_dir), "GBDT", overrides)


def model_round_trip(spark: SparkSession, data_dir: str, overrides: dict[str, dict] | None = None) -> DataFrame:
    """Each classifier fitted, stored with its centres, loaded back and rescored.

    Both predictions are added to the same rows in one pass, so no join is
    needed to line them up.
    """
    tables = ClickTables(spark, data_dir)
    store = ModelStore(spark, scratch_path(spark, "round-trip-store"))
    rows, centres = _segmented_rows(tables)
    features = feature_columns(True)
    models = fit_all(rows, [FitRequest(name, features, model_parameters(name, (overrides or {}).get(name)), centres)
                            for name in MODEL_NAMES])
    rows.unpersist()
    test = scoring_rows(tables.scoring_clicks("drop").frame).persist(StorageLevel.MEMORY_AND_DISK)
    out = None
    for name, model in zip(MODEL_NAMES, models):
        store.save_model(model)
        loaded = store.load_model(name)
        both = loaded.predict(model.predict(test, "result_before"), "result_after")
        pair = both.select(F.lit(name).alias("model_name"), *FEATURES, "result_before", "result_after")
        out = pair if out is None else out.unionByName(pair)
    return out
