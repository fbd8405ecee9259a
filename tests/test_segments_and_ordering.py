"""Segment assignment ties, k-means laws, row numbering and folds."""

import math

from pyspark.sql import functions as F

from clicksift.config import FEATURES, LABEL
from clicksift.operators.ordering import balanced_folds, hash_row_index, sorted_row_index
from clicksift.operators.segments import Centre, assign_segments, centre_membership, fit_centres

FIXED = [Centre(0, 0, 2), Centre(1, 1, 7), Centre(2, 3, 12), Centre(3, 5, 17), Centre(4, 6, 22)]


def test_equal_distance_goes_to_lowest_id(spark):
    # (3, 4) is at distance 2*sqrt(2)... from (1, 2) and (5, 6): equally near centres 0 and 1.
    centres = [Centre(0, 1, 2), Centre(1, 5, 6), Centre(2, 0, 20)]
    df = spark.createDataFrame([(3, 4), (1, 2), (6, 23)], "weekday int, hour int")
    got = assign_segments(df, centres, "c", distance_col="d").collect()
    assert [r["c"] for r in got] == [0, 0, 2]
    assert math.isclose(got[0]["d"], math.sqrt(8))


def test_fixed_centres_on_known_points(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (6, 23), (2, 9)], "weekday int, hour int")
    assert [r[0] for r in assign_segments(df, FIXED, "c").select("c").collect()] == [0, 0, 4, 1]


def test_fit_centres_laws(spark, small_dir):
    from clicksift.plans.catalog import ClickTables
    from clicksift.operators.features import training_rows
    rows = training_rows(ClickTables(spark, small_dir).training_clicks("drop").frame).cache()
    centres = fit_centres(rows)
    assert 1 <= len(centres) <= 5
    assert [(c.weekday, c.hour) for c in centres] == sorted((c.weekday, c.hour) for c in centres)
    members = centre_membership(rows, centres).collect()
    assert sum(r["n_points"] for r in members) == rows.count()
    assigned = assign_segments(rows, centres, "c").groupBy("c").agg(
        F.avg("weekday").alias("w"), F.avg("hour").alias("h")).collect()
    for r in assigned:
        c = centres[r["c"]]
        assert abs(c.weekday - r["w"]) < 1e-3 and abs(c.hour - r["h"]) < 1e-3


def test_hash_row_index_is_dense_and_partition_independent(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"), F.col("id").alias("v"))
    a = {r["k"]: r["row_index"] for r in hash_row_index(df, ["k"]).collect()}
    b = {r["k"]: r["row_index"] for r in hash_row_index(df.repartition(13), ["k"]).collect()}
    assert sorted(a.values()) == list(range(1000))
    assert a == b


def test_sorted_row_index_follows_order(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(200)], "a int, b int").repartition(5)
    rows = sorted_row_index(df, ["a", "b"]).collect()
    got = sorted((r["row_index"], r["a"], r["b"]) for r in rows)
    want = [(i, a, b) for i, (a, b) in enumerate(sorted((i % 7, i) for i in range(200)))]
    assert got == want


def test_balanced_folds(spark, small_dir):
    from clicksift.plans.feature_jobs import training_features
    rows = training_features(spark, small_dir)
    keys = list(FEATURES) + [LABEL]
    a = balanced_folds(rows, list(FEATURES)).collect()
    b = balanced_folds(rows.repartition(17), list(FEATURES)).collect()
    sizes = {}
    for r in a:
        sizes[r["fold"]] = sizes.get(r["fold"], 0) + 1
    assert set(sizes) == {0, 1, 2, 3, 4}
    assert all(0.18 * len(a) <= n <= 0.22 * len(a) for n in sizes.values())
    assert len(a) == rows.count()
    as_map = lambda rs: {tuple(r[k] for k in keys): r["fold"] for r in rs}
    assert as_map(a) == as_map(b)


def test_rows_that_differ_in_their_label_share_a_fold(spark):
    rows = spark.createDataFrame([(i, label) for i in range(50) for label in (0, 1)], "k int, is_attributed int")
    folds = balanced_folds(rows, ["k"]).groupBy("k").agg(F.countDistinct("fold").alias("n")).collect()
    assert len(folds) == 50 and {r["n"] for r in folds} == {1}
