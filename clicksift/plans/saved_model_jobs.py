"""Jobs that score with the saved classifiers and saved centres.

A saved model is small (a short vector of weights, or trees of a few nodes), so
it becomes a column expression and scoring is a single scan; no model data is
joined or broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.config import DEFAULT_MODEL, FEATURES, LABEL, SEGMENT_COLUMN, check_model_name
from clicksift.functions.linear import positive_margin
from clicksift.ml.model import ClickModel
from clicksift.operators import features as feat
from clicksift.operators.evaluation import ranking_quality, tag_outcomes
from clicksift.operators.segments import assign_segments
from clicksift.plans.catalog import ClickTables
from clicksift.plans.scoring import score_clicks, score_each_click, score_file as score_file_job
from clicksift.session import scratch_path
from clicksift.sources.predictions import read_predictions_csv
from clicksift.sources.predictions import write_predictions_csv as write_csv

# Models scored in one pass over the rows, so that its plan stays short enough to compile.
MODELS_PER_PASS = 50


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows scored with the saved default model, tagged Yes/No against the label."""
    tables = ClickTables(spark, data_dir)
    model = tables.saved_linear_model(DEFAULT_MODEL, True)
    rows = feat.training_rows(tables.training_clicks("drop").frame)
    scored = tag_outcomes(model.predict(rows))
    return scored.select(*FEATURES, LABEL, SEGMENT_COLUMN, "result", "outcome")


def _scored_by_each(rows: DataFrame, models: list[ClickModel]) -> DataFrame:
    """``rows`` once per model, with model_name, clustering, score and result.

    Each row carries one struct per model, exploded after the scan, so the rows are
    read (and deduplicated) once for every ``MODELS_PER_PASS`` models.
    """
    centres = next((m.centres for m in models if m.clustering), None)
    if centres:
        rows = assign_segments(rows, centres)
    passes = []
    for i in range(0, len(models), MODELS_PER_PASS):
        scores = F.array(*[
            F.struct(F.lit(m.model_name).alias("model_name"), F.lit(m.clustering).alias("clustering"),
                     m.score().alias("score")) for m in models[i:i + MODELS_PER_PASS]])
        passes.append(rows.select("*", F.explode(scores).alias("_m")).select(*rows.columns, "_m.*"))
    return reduce(DataFrame.unionByName, passes).withColumn("result", positive_margin(F.col("score")))


def _scored_training_rows(tables: ClickTables, models: list[ClickModel]) -> DataFrame:
    return _scored_by_each(feat.training_rows(tables.training_clicks("drop").frame), models)


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right and wrong predictions of each saved linear model over the training rows."""
    tables = ClickTables(spark, data_dir)
    scored = _scored_training_rows(tables, tables.saved_linear_models())
    return tag_outcomes(scored).groupBy("model_name", "clustering", "outcome") \
        .agg(F.count(F.lit(1)).alias("n"))


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each saved linear model on the training rows (0.0 when none right)."""
    tables = ClickTables(spark, data_dir)
    scored = _scored_training_rows(tables, tables.saved_linear_models())
    agg = scored.groupBy("model_name", "clustering").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("result") == F.col(LABEL)).cast("long")).alias("n_correct"))
    return agg.withColumn("accuracy", F.when(F.col("n") > 0, F.col("n_correct") / F.col("n"))
                          .otherwise(F.lit(0.0)).cast("double"))


def _scoring_rows(tables: ClickTables) -> DataFrame:
    return feat.scoring_rows(tables.scoring_clicks("drop").frame)


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clicks scored by both saved logistic models with the segment: margin and class."""
    tables = ClickTables(spark, data_dir)
    models = [m for m in tables.saved_linear_models(clustering=True) if m.model_name in ("LRlbfgs", "LRsgd")]
    return _scored_by_each(_scoring_rows(tables), models).select(
        "model_name", *FEATURES, SEGMENT_COLUMN, F.col("score").alias("margin"), "result")


def score_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clicks scored by the saved support vector model with the segment."""
    tables = ClickTables(spark, data_dir)
    return _scored_by_each(_scoring_rows(tables), [tables.saved_linear_model("SVM", True)]).select(
        *FEATURES, SEGMENT_COLUMN, F.col("score").alias("margin"), "result")


def score_test_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clicks scored by every saved linear model, with and without the segment."""
    tables = ClickTables(spark, data_dir)
    return _scored_by_each(_scoring_rows(tables), tables.saved_linear_models()).select(
        "model_name", "clustering", *FEATURES, "result")


def score_per_click_by_model(spark: SparkSession, data_dir: str, model_name: str | None = None) -> DataFrame:
    """Every click scored on its own by every saved model, or those of one name, tree ensembles included."""
    tables = ClickTables(spark, data_dir)
    models = tables.saved_models(model_name)
    clicks = feat.with_time_features(tables.scoring_clicks("drop", keep_click_id=True).frame)
    return _scored_by_each(clicks.select("click_id", *FEATURES), models).select(
        "model_name", "clustering", "click_id", "result")


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every saved model finds the rare attributed clicks among the training rows.

    Confusion counts, precision, recall and area under the ROC curve; accuracy alone hides
    a model that never predicts an attribution.
    """
    tables = ClickTables(spark, data_dir)
    return ranking_quality(_scored_training_rows(tables, tables.saved_models()), ["model_name", "clustering"])


def score_per_click(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Every click scored on its own, keeping its click_id."""
    check_model_name(model_name)
    tables = ClickTables(spark, data_dir)
    model = tables.saved_linear_model(model_name, True)
    clicks = tables.scoring_clicks("drop", keep_click_id=True).frame
    return score_each_click(clicks, model)


def _stored_default(tables: ClickTables, model_name: str, clustering: bool):
    store = tables.seeded_store("score-store", with_centres=clustering,
                                models=[tables.saved_linear_model(model_name, clustering)])
    return store


def score_file(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL,
               output_path: str | None = None) -> DataFrame:
    """Score the clicks with the stored model by name and write the predictions CSV folder.

    The folder (a fresh one unless given) is replaced if it exists.
    """
    check_model_name(model_name)
    tables = ClickTables(spark, data_dir)
    store = _stored_default(tables, model_name, True)
    clicks = tables.scoring_clicks("drop")
    output_path = output_path or scratch_path(spark, "predictions")
    score_file_job(clicks.frame, store, model_name, output_path, replace=True)
    clicks.log_dropped()
    return read_predictions_csv(spark, output_path)


def score_file_no_clustering(spark: SparkSession, data_dir: str,
                             model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Score with a stored model trained without the segment: seven features only."""
    check_model_name(model_name)
    tables = ClickTables(spark, data_dir)
    store = _stored_default(tables, model_name, False)
    model = store.load_model(model_name)
    return score_clicks(tables.scoring_clicks("drop").frame, model)


def number_prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default predictions numbered from 0 in ascending feature order."""
    tables = ClickTables(spark, data_dir)
    model = tables.saved_linear_model(DEFAULT_MODEL, True)
    return score_clicks(tables.scoring_clicks("drop").frame, model, in_feature_order=True)


def write_predictions_csv(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the default predictions as a CSV folder, in place of an earlier one, and read it back."""
    tables = ClickTables(spark, data_dir)
    model = tables.saved_linear_model(DEFAULT_MODEL, True)
    predictions = score_clicks(tables.scoring_clicks("drop").frame, model)
    output_path = output_path or scratch_path(spark, "predictions")
    write_csv(predictions, output_path, replace=True)
    return read_predictions_csv(spark, output_path)


def prediction_rate_by_cell(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Share of distinct clicks to score that the saved model predicts as attributed, per
    weekday-hour cell, with the cell's time segment: a check of where the model fires."""
    check_model_name(model_name)
    tables = ClickTables(spark, data_dir)
    model = tables.saved_linear_model(model_name, True)
    scored = model.predict(_scoring_rows(tables))
    cells = scored.groupBy("weekday", "hour", SEGMENT_COLUMN).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("result").cast("bigint").alias("n_predicted"))
    return cells.select("weekday", "hour", F.col(SEGMENT_COLUMN).alias("centre_id"), "n_rows", "n_predicted",
                        (F.col("n_predicted") / F.col("n_rows")).alias("rate"))
