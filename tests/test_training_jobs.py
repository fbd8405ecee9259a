"""Training, validation and saving jobs on the small tables, with small models where trees are fitted."""

import json
import os

import pytest
from pyspark.sql import functions as F

from clicksift.config import FEATURES, LABEL, MODEL_NAMES, SEGMENT_COLUMN
from clicksift.config import effective_parameters as model_parameters
from clicksift.ml.store import ModelStore
from clicksift.plans import feature_jobs, training_jobs
from clicksift.plans.catalog import ClickTables

# Few trees and steps: these tests check what a job does, not how well a model fits.
SMALL = {"RF": {"numTrees": 3, "maxDepth": 4}, "GBDT": {"numIterations": 3},
         "LRsgd": {"iterations": 3}, "SVM": {"iterations": 3}, "LRlbfgs": {"iterations": 20}}


@pytest.fixture(scope="module")
def n_rows(spark, small_dir):
    return feature_jobs.training_features(spark, small_dir).count()


@pytest.fixture(scope="module")
def baseline(spark, small_dir):
    return feature_jobs.majority_baseline(spark, small_dir).first()["accuracy"]


def check_report(rows, folds):
    """Fold rows with their accuracy, then a row with sums and the plain mean."""
    by_fold = {r["fold"]: r for r in rows}
    assert set(by_fold) == {*range(folds), None} and len(rows) == folds + 1
    parts = [by_fold[i] for i in range(folds)]
    assert all(r["accuracy"] == r["n_correct"] / r["n"] for r in parts)
    total = by_fold[None]
    assert (total["n"], total["n_correct"]) == (sum(r["n"] for r in parts), sum(r["n_correct"] for r in parts))
    assert total["accuracy"] == pytest.approx(sum(r["accuracy"] for r in parts) / folds)
    return total


def test_fold_assignment_covers_every_training_row(spark, small_dir, n_rows):
    folds = feature_jobs.fold_assignment(spark, small_dir)
    sizes = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert set(sizes) == set(range(5)) and sum(sizes.values()) == n_rows
    assert all(0.18 * n_rows <= n <= 0.22 * n_rows for n in sizes.values())
    assert folds.groupBy(*FEATURES).agg(F.countDistinct("fold").alias("k")).filter("k > 1").count() == 0


def test_holdout_and_cross_validation_agree(spark, small_dir, n_rows, baseline):
    one = training_jobs.holdout_accuracy(spark, small_dir, fold=1).first()
    report = training_jobs.cross_validate(spark, small_dir, folds_to_run=5).collect()
    total = check_report(report, 5)
    assert total["n"] == n_rows and total["accuracy"] >= baseline - 0.02
    same = next(r for r in report if r["fold"] == 1)
    assert (one["n"], one["n_correct"]) == (same["n"], same["n_correct"])


def test_all_models_are_validated_on_the_same_folds(spark, small_dir, n_rows):
    rows = training_jobs.cross_validate_all_models(spark, small_dir, SMALL).collect()
    one_fold = training_jobs.compare_models(spark, small_dir, SMALL).collect()
    for name in MODEL_NAMES:
        mine = [r for r in rows if r["model"] == name]
        assert check_report(mine, 5)["n"] == n_rows
        first = [r for r in one_fold if r["model"] == name]
        check_report(first, 1)
        assert json.loads(first[0]["params"]) == model_parameters(name, SMALL[name])
    assert len({(r["fold"], r["n"]) for r in rows}) == 6


def test_training_twice_on_one_store(spark, small_dir, scratch):
    reports = [training_jobs.train_model(spark, small_dir, scratch).collect() for _ in range(2)]
    check_report(reports[0], 1)
    assert sorted(map(str, reports[0])) == sorted(map(str, reports[1]))
    assert ModelStore(spark, scratch).load_model("LRlbfgs").clustering


def test_refit_keeps_a_stored_model_unless_told_to(spark, small_dir, scratch, n_rows, baseline):
    first, second, third = (training_jobs.refit_and_save_model(spark, small_dir, "LRlbfgs", overwrite, scratch).first()
                            for overwrite in (False, False, True))
    assert [r["action"] for r in (first, second, third)] == ["written", "skipped", "replaced"]
    assert first["n_rows"] == n_rows and first["in_sample_accuracy"] >= baseline - 0.02


def test_tuning_stores_the_chosen_candidate(spark, small_dir, scratch, n_rows):
    candidates = [{"numTrees": 1, "maxDepth": 1}, {"numTrees": 3, "maxDepth": 5}, {"numTrees": 1, "maxDepth": 1}]
    rows = training_jobs.tune_model(spark, small_dir, "RF", candidates, scratch).orderBy("candidate").collect()
    assert [r["candidate"] for r in rows] == [0, 1, 2] and {r["n"] for r in rows} == {n_rows}
    best = max(rows, key=lambda r: (r["accuracy"], -r["candidate"]))
    assert [r["candidate"] for r in rows if r["chosen"]] == [best["candidate"]]
    stored = ModelStore(spark, scratch).load_model("RF")
    assert stored.params == json.loads(best["params"]) and stored.centres and SEGMENT_COLUMN in stored.features
    with pytest.raises(ValueError):
        training_jobs.tune_model(spark, "no such folder", "XGB")


def write_requests(spark, small_dir, folder, runs):
    """The small tables beside made-up training requests."""
    for table in ("train_clicks", "saved_centres"):
        os.symlink(os.path.join(small_dir, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))
    spark.createDataFrame(runs, "run_id int, model_name string, clustering boolean, save_model boolean, "
                                "overwrite boolean, folds_to_run int, params string") \
        .write.parquet(os.path.join(folder, "training_runs.parquet"))


def test_requests_are_checked_and_all_valid_ones_fitted(spark, small_dir, scratch, monkeypatch):
    write_requests(spark, small_dir, scratch, [
        (1, "SVM", True, False, False, None, '{"iterations": 2, "bogus": 1}'),
        (2, "SVM", False, True, False, 2, '{"iterations": 2}'), (3, "LRlbfgs", True, True, False, 1, '[1'),
        (4, " SVM", True, True, False, 1, None), (5, "RF", True, True, False, 6, None),
        (6, "SVM", True, True, False, 1, '{"iterations": 2}')])
    checked = {r["run_id"]: r for r in training_jobs.validate_run_requests(spark, scratch).collect()}
    assert [checked[i]["valid"] for i in range(1, 7)] == [True, True, True, False, False, True]
    assert checked[1]["folds"] == 1 and all((r["reason"] is None) == r["valid"] for r in checked.values())
    params = {r["run_id"]: json.loads(r["params"]) for r in training_jobs.effective_parameters(spark, scratch).collect()}
    short = model_parameters("SVM", {"iterations": 2})
    assert params == {1: short, 2: short, 3: model_parameters("LRlbfgs"), 6: short}

    fitted = []
    fit_all = training_jobs.fit_all
    monkeypatch.setattr(training_jobs, "fit_all", lambda rows, requests: fitted.extend(requests) or fit_all(rows, requests))
    store = os.path.join(scratch, "store")
    actions = training_jobs.save_model_if_absent(spark, scratch, store).orderBy("run_id").collect()
    assert [(r["run_id"], r["action"]) for r in actions] == [(1, "not_saved"), (2, "written"), (3, "written"),
                                                              (6, "skipped")]
    assert len(fitted) == 4
    assert not ModelStore(spark, store).load_model("SVM").clustering
    for _ in range(2):
        report = training_jobs.run_training_requests(spark, scratch, store).collect()
        for run_id, folds in ((1, 1), (2, 2), (3, 1), (6, 1)):
            check_report([r for r in report if r["run_id"] == run_id], folds)


def test_stored_models_predict_as_before(spark, small_dir):
    both = training_jobs.model_round_trip(spark, small_dir, SMALL)
    counts = {r["model_name"]: r for r in both.groupBy("model_name").agg(
        F.count("*").alias("n"), F.sum((F.col("result_before") != F.col("result_after")).cast("int")).alias("changed")).collect()}
    n = feature_jobs.scoring_features(spark, small_dir).count()
    assert set(counts) == set(MODEL_NAMES) and all((r["n"], r["changed"]) == (n, 0) for r in counts.values())


@pytest.mark.parametrize("name,fit,score", [
    ("RF", training_jobs.fit_random_forest, training_jobs.score_random_forest),
    ("GBDT", training_jobs.fit_boosted_trees, training_jobs.score_boosted_trees)])
def test_tree_jobs_predict_every_row(spark, small_dir, n_rows, baseline, name, fit, score):
    fitted = fit(spark, small_dir, SMALL[name])
    right = fitted.agg(F.count("*").alias("n"), F.avg((F.col("result") == F.col(LABEL)).cast("int")).alias("share")).first()
    assert right["n"] == n_rows and right["share"] >= baseline - 0.02
    scored = score(spark, small_dir, SMALL[name])
    assert scored.count() == feature_jobs.scoring_features(spark, small_dir).count()
    assert scored.filter(~F.col("result").isin(0, 1)).count() == 0


def test_other_fits_give_one_weight_a_feature(spark, small_dir):
    features = [*FEATURES, SEGMENT_COLUMN]
    assert [r["feature"] for r in training_jobs.fit_lr_lbfgs(spark, small_dir).orderBy("index").collect()] == features


def test_training_on_chunk_files_and_scoring_afterwards(spark, small_dir):
    check_report(training_jobs.train_from_chunk_files(spark, small_dir).collect(), 1)
    scored = training_jobs.train_and_score_test(spark, small_dir)
    assert scored.select(*FEATURES).exceptAll(feature_jobs.scoring_features(spark, small_dir)).count() == 0


def test_interrupted_saves_are_ignored(spark, small_dir, scratch):
    model = ClickTables(spark, small_dir).saved_linear_model("SVM", True)
    store = ModelStore(spark, scratch)
    # What a save leaves behind when it stops before it is published.
    model.save(spark, os.path.join(scratch, "models", "SVM", "unfinished"))
    os.makedirs(os.path.join(scratch, "models", "SVM", "published", "_temporary"))
    os.makedirs(os.path.join(scratch, "centres", "unfinished"))
    assert not store.has_model("SVM") and not store.has_centres()
    assert store.save_model(model) == "written" and store.load_model("SVM").weights == model.weights
    store.save_centres(model.centres)
    assert store.load_centres() == model.centres
