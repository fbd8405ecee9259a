"""Jobs over the upload folder: listing, header checks, parsing, quarantine, scoring.

The upload folder is given as the ``landed_lines`` table, one row per line
of every uploaded file.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.config import DEFAULT_MODEL, FEATURES, LABEL, SEGMENT_COLUMN, check_model_name
from clicksift.functions.naming import prediction_output_name
from clicksift.ml.model import ClickModel
from clicksift.ml.store import ModelStore
from clicksift.operators.features import with_time_features
from clicksift.plans.catalog import ClickTables
from clicksift.session import scratch_path
from clicksift.sources import landing
from clicksift.sources.predictions import read_upload_predictions, write_upload_predictions

FOLDER_OUTPUT_COLUMNS = ["output_name", "file_name", *FEATURES, SEGMENT_COLUMN, "result"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ClickTables(spark, data_dir).table("landed_lines").select(
        "file_name", "line_no", "line", "arrived_at")


def list_landed_files(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Every uploaded file with its line count, arrival, CSV decision and output name."""
    check_model_name(model_name)
    return landing.landed_files(_lines(spark, data_dir), model_name)


def validate_landed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names, missing required columns and kind of every accepted upload."""
    return landing.header_report(_lines(spark, data_dir))


def parse_click_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """click_time text of every well-formed data line, with its parsed timestamp or null."""
    return landing.click_time_texts(landing.classified_lines(_lines(spark, data_dir)))


def parse_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scoring clicks from every valid line of the accepted uploads."""
    return landing.parsed_clicks(landing.classified_lines(_lines(spark, data_dir)))


def quarantine_landed_rows(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Uploaded data lines that cannot be scored, with their text and a reason.

    The quarantine is written as its own parquet table and read back.
    """
    quarantined = landing.quarantined_lines(landing.classified_lines(_lines(spark, data_dir)))
    output_path = output_path or scratch_path(spark, "quarantine")
    quarantined.write.parquet(output_path)
    return spark.read.parquet(output_path)


def landed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: accepted, header_ok and counts of valid, quarantined, blank and distinct rows."""
    return landing.file_report(_lines(spark, data_dir))


def landed_clicks_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of each upload per weekday and hour beside the time it landed: late or shifted
    uploads stand out, and a wide span of click times shows that several weeks are mixed."""
    lines = _lines(spark, data_dir)
    return landing.clicks_by_hour(lines, landing.parsed_clicks(landing.classified_lines(lines)))


def union_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of every labelled upload as one training log, repeats kept."""
    lines = _lines(spark, data_dir)
    headers = landing.landed_headers(lines)
    return landing.labelled_clicks(landing.classified_lines(lines, headers), headers)


def combine_chunk_sets(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """One deduplicated training table per delivered set of labelled chunk files.

    A set in which any file lacks a needed column is refused whole: its faulty files and their
    missing columns go to ``<output_root>/refused``. Invalid lines of the other sets go to
    ``<output_root>/quarantine``. The folder (a fresh one unless given) must not hold either yet.
    """
    lines = ClickTables(spark, data_dir).table("chunk_lines").select("set_id", "file_name", "line_no", "line")
    output_root = output_root or scratch_path(spark, "chunk-sets")
    headers = landing.file_headers(lines, landing.SET_KEYS)
    landing.refused_set_files(headers).write.parquet(os.path.join(output_root, "refused"))
    classified = landing.accepted_set_lines(lines, headers)
    classified.filter(F.col("status") == "quarantined").select("set_id", *landing.QUARANTINE_COLUMNS) \
        .write.parquet(os.path.join(output_root, "quarantine"))
    clicks = with_time_features(classified.filter(F.col("status") == "valid"))
    return clicks.select("set_id", *FEATURES, LABEL).distinct()


def score_folder_with(models: list[ClickModel], lines: DataFrame, output_root: str,
                      quarantine_path: str | None = None) -> None:
    """Score each accepted upload with each model; one CSV output per file and model.

    The uploads are parsed once for all models. Output goes to
    ``<output_root>/output_name=<file>_<model>_predicted.csv/``; rerunning
    replaces exactly the outputs of the files given (dynamic partition
    overwrite) and leaves every other file's output as it is. An accepted file
    without any valid line gets one row that holds only its name, so that a
    file sent again in a damaged state does not keep its old predictions.
    Lines that cannot be scored go to ``<quarantine_path>/file=<name>/`` in the same way.
    Read the predictions with ``sources.predictions.read_upload_predictions``.
    """
    headers = landing.landed_headers(lines)
    classified = landing.classified_lines(lines, headers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if quarantine_path:
            _write_quarantine(landing.quarantined_lines(classified), headers, quarantine_path)
        per_file = landing.scoring_rows_per_file(landing.parsed_clicks(classified))
        empty = headers.select("file_name").join(per_file.select("file_name").distinct(), "file_name", "left_anti")
        for clustering in (True, False):
            columns = ["file_name", *FEATURES, "result"] + ([SEGMENT_COLUMN] if clustering else [])
            parts = []
            for model in (m for m in models if m.clustering == clustering):
                scored = model.predict(per_file).select(*columns)
                both = scored.unionByName(empty, allowMissingColumns=True)
                parts.append(both.withColumn("output_name", prediction_output_name("file_name", model.model_name)))
            if parts:
                write_upload_predictions(reduce(DataFrame.unionByName, parts), output_root)
    finally:
        classified.unpersist()


def _write_quarantine(quarantined: DataFrame, headers: DataFrame, path: str) -> None:
    """Write quarantined lines, each file's in place of those it had; a file without any keeps an empty row."""
    clean = headers.select("file_name").join(quarantined.select("file_name").distinct(), "file_name", "left_anti")
    rows = quarantined.unionByName(clean, allowMissingColumns=True).withColumn("file", F.col("file_name"))
    rows.hint("rebalance", "file").write.partitionBy("file").option("partitionOverwriteMode", "dynamic") \
        .mode("overwrite").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Lines that ``score_folder_with`` could not score, of all files under ``path``."""
    raw = spark.read.schema("file_name string, line_no int, line string, reason string, file string").parquet(path)
    return raw.filter(F.col("line_no").isNotNull()).drop("file")


def _with_model_name(df: DataFrame) -> DataFrame:
    model = F.regexp_extract(F.col("output_name"), r"_([A-Za-z]+)_predicted\.csv$", 1)
    return df.withColumn("model_name", model)


def score_folder(spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL,
                 output_root: str | None = None, store: ModelStore | None = None) -> DataFrame:
    """Each accepted upload scored separately by a stored model; one output per file.

    The model comes from ``store``, where it may be of any kind, or else from the saved
    weights that use the time segment.
    """
    check_model_name(model_name)
    if store is None:
        model = ClickTables(spark, data_dir).saved_linear_model(model_name, True)
    else:
        model = store.load_model(model_name)
    output_root = output_root or scratch_path(spark, "folder-predictions")
    score_folder_with([model], _lines(spark, data_dir), output_root, output_root + "-quarantine")
    return read_upload_predictions(spark, output_root).select(*FOLDER_OUTPUT_COLUMNS)


def score_folder_all_models(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Each accepted upload scored by every saved linear model that uses the segment."""
    models = ClickTables(spark, data_dir).saved_linear_models(clustering=True)
    return _score_uploads(spark, data_dir, models, output_root)


def score_uploads_any_model(spark: SparkSession, data_dir: str, model_name: str | None = None,
                            output_root: str | None = None) -> DataFrame:
    """Each accepted upload scored by every stored classifier, or the named one, tree ensembles included.

    Where a name is stored both with and without the time segment, the one without is used.
    """
    models = {}
    for model in ClickTables(spark, data_dir).saved_models(model_name):
        if model.model_name not in models or not model.clustering:
            models[model.model_name] = model
    return _score_uploads(spark, data_dir, list(models.values()), output_root)


def _score_uploads(spark: SparkSession, data_dir: str, models: list[ClickModel], output_root: str | None) -> DataFrame:
    output_root = output_root or scratch_path(spark, "folder-predictions")
    score_folder_with(models, _lines(spark, data_dir), output_root, output_root + "-quarantine")
    return _with_model_name(read_upload_predictions(spark, output_root)).select("model_name", *FOLDER_OUTPUT_COLUMNS)
