"""The training job: read, derive, deduplicate, segment, validate, report, save.

1. Check the model name and fold count before touching any data.
2. Derive weekday and hour, keep distinct (features, label) rows.
3. With clustering on, reuse the stored time-segment centres, or fit and
   store them (only when saving is on), and add the segment feature.
4. Deal the rows into five repeatable folds of about equal size; the table is
   cached once and shared by every fit.
5. For each evaluated fold, fit on the other four and count right
   predictions on it; then add the unweighted mean over the folds.
6. Refit on all rows and store the model, unless one of that name is
   already stored and overwriting was not asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clicksift.config import (DEFAULT_MODEL, FEATURES, FOLD_SEED, N_FOLDS, SEGMENT_COLUMN,
                              check_model_name, effective_parameters, parameters_json)
from clicksift.ml.model import ClickModel
from clicksift.ml.store import NOT_SAVED, SKIPPED, ModelStore, path_exists
from clicksift.operators.classifiers import fit_classifier
from clicksift.operators.evaluation import FoldScore, in_sample_accuracy, mean_accuracy, validate_folds
from clicksift.operators.features import feature_columns, training_rows
from clicksift.operators.ordering import balanced_folds
from clicksift.operators.segments import Centre, assign_segments, fit_centres
from clicksift.session import checkpoint_root

REPORT_SCHEMA = "model string, fold int, params string, n bigint, n_correct bigint, accuracy double"


def check_folds(folds_to_run: int | None) -> int:
    folds = 1 if folds_to_run is None else int(folds_to_run)
    if not 1 <= folds <= N_FOLDS:
        raise ValueError(f"folds_to_run must lie in 1-{N_FOLDS}, not {folds}")
    return folds


def with_folds(rows: DataFrame) -> DataFrame:
    """Add a repeatable ``fold`` column; rows that differ only in their label share a fold."""
    return balanced_folds(rows, hash_cols=list(FEATURES), n_folds=N_FOLDS, seed=FOLD_SEED)


def resolve_centres(store: ModelStore | None, rows: DataFrame, save: bool,
                    cells: DataFrame | None = None) -> list[Centre]:
    """Stored centres if there are any; otherwise fit them, storing them when ``save``."""
    if store is not None and store.has_centres():
        return store.load_centres()
    centres = fit_centres(rows, cells=cells)
    if save and store is not None:
        store.save_centres(centres)
    return centres


def prepare_rows(clicks: DataFrame, centres: list[Centre] | None, folds: bool = True) -> DataFrame:
    """Distinct training rows with the segment (if centres given) and, unless left out, folds.

    The table is scanned once per solver iteration, so it is checkpointed to
    the shared checkpoint folder (a lost executor re-reads it instead of
    recomputing the deduplication and folds) and cached in memory.
    """
    checkpoint_root(clicks.sparkSession)
    rows = training_rows(clicks)
    if centres:
        rows = assign_segments(rows, centres)
    return (with_folds(rows) if folds else rows).checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def validate(rows: DataFrame, model_name: str, features: list[str], params: dict,
             folds_to_run: int, centres: list[Centre] | None) -> list[FoldScore]:
    """Scores of folds 0..folds_to_run-1, each fitted on the other folds."""
    return validate_folds(rows, model_name, features, params, folds_to_run, centres)


def report_entries(model_label: str, params: dict | None, scores: list[FoldScore]) -> list[tuple]:
    """Report rows: one per fold, then a summary row with fold null."""
    text = parameters_json(params) if params is not None else None
    out = [(model_label, s.fold, text, s.n, s.n_correct, float(s.accuracy)) for s in scores]
    out.append((model_label, None, text, sum(s.n for s in scores),
                sum(s.n_correct for s in scores), float(mean_accuracy(scores))))
    return out


@dataclass
class TrainingResult:
    report: DataFrame
    action: str
    model: ClickModel | None
    centres: list[Centre] | None


def train(spark: SparkSession, clicks: DataFrame, store: ModelStore | None = None,
          model_name: str = DEFAULT_MODEL, clustering: bool = True, folds_to_run: int | None = 1,
          overrides: dict | str | None = None, save_model: bool = True, overwrite: bool = False,
          report_path: str | None = None, rows: DataFrame | None = None) -> TrainingResult:
    """Run the training job on typed clicks (see ``sources.clicks``).

    ``rows`` may pass a prepared, cached training table (``prepare_rows``) to
    share it between several runs. The report is also written as JSON under
    ``report_path`` when given; an existing report there is an error, raised
    before any fit.
    """
    check_model_name(model_name)
    folds = check_folds(folds_to_run)
    if report_path and path_exists(spark, report_path):
        raise FileExistsError(f"a report already exists under {report_path}")
    params = effective_parameters(model_name, overrides)
    centres = None
    if clustering:
        base = training_rows(clicks) if rows is None else rows
        centres = resolve_centres(store, base, save=save_model)
    own_rows = rows is None
    if own_rows:
        rows = prepare_rows(clicks, centres)
    elif clustering and SEGMENT_COLUMN not in rows.columns:
        rows = assign_segments(rows, centres)
    features = feature_columns(clustering)
    scores = validate(rows, model_name, features, params, folds, centres)
    report = spark.createDataFrame(report_entries(model_name, params, scores), REPORT_SCHEMA)
    if report_path:
        report.coalesce(1).write.json(report_path)
    action, model = NOT_SAVED, None
    if save_model and store is not None:
        if store.has_model(model_name) and not overwrite:
            action = SKIPPED
        else:
            model = fit_classifier(rows, model_name, features, centres, params=params)
            action = store.save_model(model, overwrite=overwrite)
    if own_rows:
        rows.unpersist()
    return TrainingResult(report, action, model, centres)


def refit_and_save(rows: DataFrame, store: ModelStore, model_name: str, features: list[str],
                   centres: list[Centre] | None, overwrite: bool = False,
                   overrides: dict | str | None = None) -> tuple[str, float | None, ClickModel | None]:
    """Fit on all rows and store, unless stored already; returns (action, accuracy, model)."""
    check_model_name(model_name)
    if store.has_model(model_name) and not overwrite:
        return SKIPPED, None, None
    params = effective_parameters(model_name, overrides)
    model = fit_classifier(rows, model_name, features, centres, params=params)
    action = store.save_model(model, overwrite=overwrite)
    return action, in_sample_accuracy(model, rows), model
