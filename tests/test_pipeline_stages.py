"""The Spark ML stages fit, transform, save and load like built-in stages."""

import os

import pytest
from pyspark.sql import functions as F

from clicksift.config import  SEGMENT_COLUMN
from clicksift.ml.stages import (LinearMarginModel, TimeFeatures,
                                 TimeSegmenter)
from clicksift.plans.catalog import ClickTables

CENTRES = [[0, 0.5, 6.0], [1, 1.5, 14.0], [2, 3.0, 6.0], [3, 4.5, 14.0], [4, 5.5, 3.0]]


@pytest.fixture(scope="module")
def clicks(spark, small_dir):
    return ClickTables(spark, small_dir).training_clicks("drop").frame.distinct().cache()


def test_segmenter_numbers_centres_in_time_order(spark, clicks):
    rows = TimeFeatures().transform(clicks)
    assigner = TimeSegmenter(k=3).fit(rows)
    centres = assigner.getOrDefault("centres")
    assert [c[0] for c in centres] == [0.0, 1.0, 2.0]
    assert [(c[1], c[2]) for c in centres] == sorted((c[1], c[2]) for c in centres)
    assert assigner.transform(rows).agg(F.max(SEGMENT_COLUMN)).first()[0] <= 2


def test_exact_zero_margin_is_class_zero(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], "a double, b double")
    out = LinearMarginModel(weights=[1.0, -1.0], featureCols=["a", "b"]).transform(df).collect()
    assert [r["result"] for r in out] == [0, 1]
