"""Feature derivation and deduplication.

Training rows are the distinct combinations of the seven click features and
the label; scoring rows the distinct combinations of the seven features. The
deduplication is a hash aggregate with a map-side partial step, so a hot
address or channel is first collapsed inside each input task before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.config import FEATURES, LABEL, SEGMENT_COLUMN
from clicksift.functions.time import hour_of, weekday_of


def with_time_features(clicks: DataFrame, ts_col: str = "click_time") -> DataFrame:
    """Add ``weekday`` (Monday 0) and ``hour`` (0-23) of the click time."""
    return clicks.withColumns({"weekday": weekday_of(ts_col), "hour": hour_of(ts_col)})


def training_rows(clicks: DataFrame) -> DataFrame:
    """Distinct (seven features, label) rows of clicks that carry a click time.

    Equal features with different labels stay as two rows; how many clicks
    share a row is not kept.
    """
    if "weekday" not in clicks.columns:
        clicks = with_time_features(clicks)
    return clicks.select(*FEATURES, LABEL).distinct()


def scoring_rows(clicks: DataFrame) -> DataFrame:
    """Distinct seven-feature rows of clicks to score."""
    if "weekday" not in clicks.columns:
        clicks = with_time_features(clicks)
    return clicks.select(*FEATURES).distinct()


def feature_columns(clustering: bool) -> list[str]:
    """Feature names in model order: seven raw features, then the segment if used."""
    return list(FEATURES) + ([SEGMENT_COLUMN] if clustering else [])


def feature_array(columns: list[str]):
    """The features as an array of doubles in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def conflicting_label_tuples(clicks: DataFrame) -> DataFrame:
    """Feature combinations seen with both labels, with click and positive counts."""
    if "weekday" not in clicks.columns:
        clicks = with_time_features(clicks)
    counts = clicks.groupBy(*FEATURES).agg(
        F.count(F.lit(1)).alias("n_clicks"),
        F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("bigint").alias("n_positive"),
        F.sum(F.when(F.col(LABEL) == 0, 1).otherwise(0)).cast("bigint").alias("_n_negative"),
    )
    return counts.filter((F.col("n_positive") > 0) & (F.col("_n_negative") > 0)).drop("_n_negative")


def majority_baseline(rows: DataFrame) -> DataFrame:
    """Accuracy of always predicting the label held by more training rows (0 on a tie)."""
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("_n1"),
    )
    n0 = F.col("n") - F.col("_n1")
    majority = F.when(F.col("_n1") > n0, 1).otherwise(0)
    n_majority = F.when(F.col("_n1") > n0, F.col("_n1")).otherwise(n0)
    return agg.select(
        majority.cast("int").alias("majority_label"),
        F.col("n").cast("bigint").alias("n"),
        n_majority.cast("bigint").alias("n_majority"),
        F.when(F.col("n") > 0, n_majority / F.col("n")).cast("double").alias("accuracy"),
    )
