"""Combining delivered sets of labelled chunk files, and the estimate of distinct rows."""

import os

import pytest
from pyspark.sql import functions as F

from clicksift.config import FEATURES
from clicksift.operators.features import with_time_features
from clicksift.plans import feature_jobs, landing_jobs
from clicksift.plans.catalog import ClickTables

HEADER = "ip,app,device,os,channel,click_time,attributed_time,is_attributed"

# Made-up deliveries for the test.
SETS = {
    (1, "a.csv"): [HEADER,
                   "10,2,1,13,245,2026-02-10 01:00:00,,0",
                   "10,2,1,13,245,2026-02-10 01:30:00,,0",
                   "11,2,1,13,245,2026-02-10 02:00:00,,2",
                   "12,2,1,13,245,not a time,,1"],
    (1, "b.csv"): [" Is_Attributed ,CHANNEL,os,device,app,ip,click_time\r",
                   "0,245,13,1,2,10,2026-02-10 01:59:59\r",
                   " 1 ,245,13,1,2,10,2026-02-10 01:00:00\r"],
    (2, "a.csv"): [HEADER, "20,2,1,13,245,2026-02-10 01:00:00,,0"],
    (2, "empty.csv"): ["ip,app,device,os,click_time,attributed_time"],
    (3, "a.csv"): [HEADER, "30,2,1,13,245,2026-02-11 23:00:00,2026-02-11 23:10:00,1"],
}


@pytest.fixture(scope="module")
def combined(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("chunks"))
    rows = [(*key, i + 1, line) for key, lines in SETS.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "set_id long, file_name string, line_no int, line string").write.parquet(f"{folder}/chunk_lines.parquet")
    found = landing_jobs.combine_chunk_sets(spark, folder, f"{folder}/out").collect()
    return found, lambda name: spark.read.parquet(os.path.join(folder, "out", name)).collect()


def test_valid_lines_of_a_set_are_combined_once(combined):
    assert sorted(map(tuple, combined[0])) == [
        (1, 10, 2, 1, 13, 245, 1, 1, 0), (1, 10, 2, 1, 13, 245, 1, 1, 1), (3, 30, 2, 1, 13, 245, 2, 23, 1)]


def test_a_file_without_data_lines_refuses_its_set_alone(combined):
    assert [(r.set_id, r.file_name, r.missing) for r in combined[1]("refused")] == [(2, "empty.csv", ["channel", "is_attributed"])]


def test_invalid_labels_and_times_are_quarantined(combined):
    found = {(r.set_id, r.file_name, r.line_no): r.reason for r in combined[1]("quarantine")}
    assert set(found) == {(1, "a.csv", 4), (1, "a.csv", 5)}
    assert found[1, "a.csv", 4] == "invalid is_attributed"


def test_distinct_rows_are_estimated_within_five_percent(spark, small_dir):
    tables = ClickTables(spark, small_dir)
    clicks = {"train_clicks": tables.training_clicks("drop").frame, "test_clicks": tables.scoring_clicks("drop").frame}
    found = {r.source: r for r in feature_jobs.approx_distinct_feature_rows(spark, small_dir).collect()}
    assert set(found) == set(clicks)
    for source, rows in clicks.items():
        exact = with_time_features(rows).select(*[F.col(c) for c in FEATURES]).distinct().count()
        assert found[source].n_rows == rows.count()
        assert found[source].approx_distinct == pytest.approx(exact, rel=0.05)
