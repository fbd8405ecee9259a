"""Scoring upload folders again, with damaged files, odd names and every kind of model."""

import datetime
import os

import pytest

from clicksift.config import FEATURES, SEGMENT_COLUMN
from clicksift.functions.trees import Tree
from clicksift.ml.model import ClickModel
from clicksift.operators.segments import Centre
from clicksift.plans.landing_jobs import score_folder_with
from clicksift.sources import landing

HEADER = "ip,app,device,os,channel,click_time"
LINEAR = ClickModel("SVM", [*FEATURES, SEGMENT_COLUMN], {}, [Centre(0, 0, 0), Centre(1, 6, 23)],
                    [0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, -1.0])
# Class 1 when the app is above 2, by two trees of one node; the third tree always says 0.
FOREST = ClickModel("RF", list(FEATURES), {}, trees=[
    Tree(1.0, [1], [2.0], [0.0, 1.0]), Tree(1.0, [1], [2.0], [0.0, 1.0]), Tree(1.0, [0], [0.0], [0.0, 0.0])])


def uploads(spark, files):
    """Made-up uploads for the test, one list of data lines per name."""
    rows = [(name, i + 1, text, datetime.datetime(2026, 2, 9)) for name, texts in files.items()
            for i, text in enumerate([HEADER, *texts])]
    return spark.createDataFrame(rows, landing.LINE_SCHEMA)


def test_tree_walk_and_tied_vote(spark):
    rows = spark.createDataFrame([(1, 5), (4, 5), (4, 9), (1, 9)], "a int, b int")
    tree = Tree(0.5, [0, 1, 1], [2.0, 5.0, 8.0], [1.0, 2.0, 3.0, 4.0])
    from clicksift.functions.trees import boosted_score, vote_margin
    assert [r[0] for r in rows.select(boosted_score([tree, tree], ["a", "b"])).collect()] == [1.0, 3.0, 4.0, 2.0]
    tied = [Tree(1.0, [0], [2.0], [0.0, 1.0]), Tree(1.0, [0], [2.0], [1.0, 0.0])]
    assert {r[0] for r in rows.select(vote_margin(tied, ["a", "b"])).collect()} == {0.0}
    with pytest.raises(ValueError):
        Tree(1.0, [0, 1], [1.0, 1.0], [0.0, 1.0, 0.0])


def test_number_of_files_does_not_follow_the_shuffle_partitions(spark, scratch):
    lines = uploads(spark, {"a.csv": [f"{i},2,1,13,245,2026-02-09 00:00:54" for i in range(200)]})
    score_folder_with([LINEAR], lines, scratch)
    folder = next(e for e in os.listdir(scratch) if e.startswith("output_name="))
    assert len([f for f in os.listdir(os.path.join(scratch, folder)) if f.endswith(".csv")]) == 1
