"""Jobs that read the click logs and derive feature tables.

Every job takes the session and the data folder and returns a DataFrame.
Clicks without a click time are left out (drop mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.config import CODE_COLUMNS, FEATURES, LABEL
from clicksift.operators import features as feat
from clicksift.operators.segments import assign_segments
from clicksift.plans.catalog import ClickTables
from clicksift.plans.training import with_folds
from clicksift.sources.clicks import ClickInput


def _reported(clicks: ClickInput) -> DataFrame:
    """The clicks, after a count over them that tells how many were left out."""
    clicks.frame.count()
    clicks.log_dropped()
    return clicks.frame


def read_training_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled clicks bound by name, attributed_time dropped, null click times left out and their count logged."""
    return _reported(ClickTables(spark, data_dir).training_clicks("drop"))


def read_scoring_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks to score bound by name, click_id dropped, null click times left out and their count logged."""
    return _reported(ClickTables(spark, data_dir).scoring_clicks("drop"))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click with its weekday (Monday 0) and hour; repeats stay."""
    clicks = ClickTables(spark, data_dir).training_clicks("drop").frame
    return feat.with_time_features(clicks).select(
        *CODE_COLUMNS, "click_time", "weekday", "hour", LABEL)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (seven features, label) rows: the training table."""
    return feat.training_rows(ClickTables(spark, data_dir).training_clicks("drop").frame)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seven-feature rows of the clicks to score."""
    return feat.scoring_rows(ClickTables(spark, data_dir).scoring_clicks("drop").frame)


def conflicting_label_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature combinations seen with both labels, with click and positive counts."""
    return feat.conflicting_label_tuples(ClickTables(spark, data_dir).training_clicks("drop").frame)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the eight-wide feature array and the label as a double."""
    tables = ClickTables(spark, data_dir)
    rows = feat.training_rows(tables.training_clicks("drop").frame)
    rows = assign_segments(rows, tables.saved_centres())
    return rows.select(*FEATURES, LABEL,
                       feat.feature_array(feat.feature_columns(True)).alias("features"),
                       F.col(LABEL).cast("double").alias("label"))


def time_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and positives per weekday-hour cell, with the cell's saved segment."""
    tables = ClickTables(spark, data_dir)
    rows = feat.training_rows(tables.training_clicks("drop").frame)
    cells = rows.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("bigint").alias("n_positive"))
    return assign_segments(cells, tables.saved_centres(), "centre_id")


def approx_distinct_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap estimate of the deduplicated size of each click log, and its exact row count.

    One pass per table with a HyperLogLog++ sketch over a hash of the seven
    features (relative standard deviation 1 %): no shuffle of the rows.
    """
    tables = ClickTables(spark, data_dir)
    out = None
    for source, clicks in (("train_clicks", tables.training_clicks("drop").frame),
                           ("test_clicks", tables.scoring_clicks("drop").frame)):
        timed = feat.with_time_features(clicks)
        key = F.xxhash64(*[F.col(c) for c in FEATURES])
        part = timed.agg(F.count(F.lit(1)).alias("n_rows"),
                         F.approx_count_distinct(key, 0.01).cast("double").alias("approx_distinct"))
        part = part.select(F.lit(source).alias("source"), "n_rows", "approx_distinct")
        out = part if out is None else out.unionByName(part)
    return out


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows dealt into five repeatable folds of about equal size."""
    rows = feat.training_rows(ClickTables(spark, data_dir).training_clicks("drop").frame)
    return with_folds(rows).select(*FEATURES, LABEL, "fold")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the more common label of the training rows."""
    return feat.majority_baseline(
        feat.training_rows(ClickTables(spark, data_dir).training_clicks("drop").frame))


def click_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health check: sizes of both click logs before and after deduplication.

    Each log is read once: clicks are first grouped by their distinct
    (features, label) row, with rows lacking a click time kept as their own
    group, and every count comes from one aggregate over those groups.
    """
    tables = ClickTables(spark, data_dir)
    has_time = F.col("click_time").isNotNull()
    train = feat.with_time_features(tables.table("train_clicks").select(*CODE_COLUMNS, "click_time", LABEL))
    groups = train.groupBy(has_time.alias("timed"), *FEATURES, LABEL).agg(F.count(F.lit(1)).alias("k"))
    timed, positive = F.col("timed"), F.col(LABEL) == 1
    train_part = groups.agg(
        F.sum(F.when(timed, F.col("k")).otherwise(0)).alias("n_clicks"),
        F.sum(F.when(~timed, F.col("k")).otherwise(0)).alias("n_null_time"),
        F.sum(F.when(timed & positive, F.col("k")).otherwise(0)).alias("n_positive"),
        F.count(F.when(timed, 1)).alias("n_training_rows"),
        F.count(F.when(timed & positive, 1)).alias("n_positive_training_rows"),
        # At most 7 x 24 cell numbers: a bounded set, and no row-duplicating rewrite
        # that a distinct count beside other aggregates would bring.
        F.size(F.collect_set(F.when(timed, F.col("weekday") * 24 + F.col("hour")))).alias("n_cells"),
    )
    test = feat.with_time_features(tables.table("test_clicks").select(*CODE_COLUMNS, "click_time")
                                   .filter(has_time))
    test_part = test.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("k")).agg(
        F.sum("k").alias("n_scoring_clicks"), F.count(F.lit(1)).alias("n_scoring_rows"))
    # Each part is a one-row aggregate; only those single rows reach the driver.
    values = {**train_part.first().asDict(), **test_part.first().asDict()}
    cols = ["n_clicks", "n_null_time", "n_positive", "n_training_rows", "n_positive_training_rows",
            "n_scoring_clicks", "n_scoring_rows", "n_cells"]
    row = tuple(int(values[c] or 0) for c in cols)
    return spark.createDataFrame([row], ", ".join(f"{c} bigint" for c in cols))
