"""Properties across jobs: idempotent deduplication, per-file folder output, command line."""

import os

from pyspark.sql import functions as F
from clicksift.config import FEATURES, SEGMENT_COLUMN
from clicksift.ml.model import ClickModel
from clicksift.operators.features import scoring_rows, training_rows
from clicksift.operators.segments import Centre
from clicksift.plans.catalog import ClickTables

MODEL = ClickModel("LRsgd", list(FEATURES) + [SEGMENT_COLUMN], {},
                   [Centre(0, 0.5, 6.0), Centre(1, 3.0, 14.0), Centre(2, 5.5, 20.0)],
                   [0.0, -0.25, 0.5, -0.125, 0.0625, -1.0, 0.5, 1.0])


def test_deduplication_is_idempotent(spark, small_dir):
    rows = training_rows(ClickTables(spark, small_dir).training_clicks("drop").frame)
    again = training_rows(rows)
    assert rows.count() == again.count()
    assert rows.exceptAll(again).count() == 0
