"""Jobs on time segments: assigning saved centres and fitting new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.config import FEATURES, LABEL, SEGMENT_COLUMN
from clicksift.ml.store import ModelStore
from clicksift.operators import features as feat
from clicksift.operators.segments import assign_segments, cell_counts, centre_membership
from clicksift.plans.catalog import ClickTables
from clicksift.plans.training import resolve_centres
from clicksift.session import scratch_path


def assign_time_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekday-hour seen in either click log, with its nearest saved centre and distance."""
    tables = ClickTables(spark, data_dir)
    cells = None
    for clicks in (tables.training_clicks("drop").frame, tables.scoring_clicks("drop").frame):
        part = feat.with_time_features(clicks).select("weekday", "hour")
        cells = part if cells is None else cells.unionByName(part)
    cells = cells.distinct()
    return assign_segments(cells, tables.saved_centres(), "centre_id", distance_col="distance")


def clustered_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the stored segment as eighth feature; stored centres are reused."""
    tables = ClickTables(spark, data_dir)
    store = tables.seeded_store("segment-store")
    rows = feat.training_rows(tables.training_clicks("drop").frame)
    centres = resolve_centres(store, rows, save=True)
    return assign_segments(rows, centres).select(*FEATURES, SEGMENT_COLUMN, LABEL)


def fit_time_clusters(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Fit five k-means time segments on the training rows, store them, report membership.

    With a store that already holds centres nothing is fitted and those are
    reported instead.
    """
    tables = ClickTables(spark, data_dir)
    store = ModelStore(spark, store_root or scratch_path(spark, "segment-fit"))
    rows = feat.training_rows(tables.training_clicks("drop").frame).select("weekday", "hour")
    # At most 168 cells: computed once, kept for the fit and the membership count.
    cells = cell_counts(rows).cache()
    centres = resolve_centres(store, rows, save=True, cells=cells)
    return centre_membership(rows, centres, cells).select(
        F.col("centre_id").cast("int"), F.col("weekday").cast("double"),
        F.col("hour").cast("double"), F.col("n_points").cast("bigint"))
