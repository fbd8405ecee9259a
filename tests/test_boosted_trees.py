"""Boosted trees grown over blocks of binned rows."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from clicksift.functions.trees import boosted_score
from clicksift.operators.binned_rows import best_splits, bin_sums, descend, sisters
from clicksift.operators.boosted_trees import fit_boosted_trees


def test_scores_equal_those_of_spark_ml(spark):
    """Made-up rows with an odd number of features; there are more rounds than between two renewals."""
    features = ["a", "b", "c"]
    rows = spark.range(6_000).select((F.col("id") % 30).alias("a"), (F.floor(F.col("id") / 30) % 20).alias("b"), F.floor(F.col("id") / 600).alias("c"))
    rows = rows.withColumn("y", ((F.col("a") * 7 + F.col("b") * F.col("c")) % 11 < 4).cast("int")).cache()
    trees = fit_boosted_trees(rows, features, "y", 23, 0.1, 3)
    vectors = VectorAssembler(inputCols=features, outputCol="v").transform(rows).withColumn("signed", F.col("y") * 2.0 - 1.0)
    theirs = GBTRegressor(featuresCol="v", labelCol="signed", maxIter=23, stepSize=0.1, maxDepth=3, maxBins=32).fit(vectors)
    both = theirs.transform(vectors).select("prediction", boosted_score(trees, features).alias("ours")).toPandas()
    assert both["ours"].to_numpy() == pytest.approx(both["prediction"].to_numpy(), abs=1e-9)


def test_memory_and_traffic_do_not_grow_with_the_rows():
    """A pass returns sums by feature, node and bin, whatever the number of rows."""
    rng = np.random.default_rng(1)
    feature, cut = np.array([0, 1, 0]), np.array([9, 20, 25])
    for n in (100, 10_000):
        bins = rng.integers(0, 32, (2, n)).astype(np.uint16)
        place = descend((bins[:1] | bins[1:] << 5), feature, cut, 2)
        want = np.where(bins[0] > 9, 2 + (bins[0] > 25), bins[1] > 20)
        assert (place == want).all()
        sums = bin_sums(bins[:1] | bins[1:] << 5, place, 4)
        assert sums.shape == (2, 4, 32) and sums[0].sum() == n


def test_sums_of_a_node_follow_from_its_parent_and_sister():
    """Only the smaller of two sister nodes has to be added up."""
    rng = np.random.default_rng(2)
    whole = rng.integers(0, 50, (4, 6, 32))
    right = np.array([True, False, False])
    part = np.where(right[:, None], whole[:, 1::2], whole[:, ::2])
    assert (sisters(part, whole[:, ::2] + whole[:, 1::2], right) == whole).all()


def test_what_nothing_separates_stays_together():
    count = np.zeros((1, 1, 32))
    count[0, 0, 3] = 5
    feature, cut, n, total = best_splits(count, 2 * count)
    assert (feature[0], cut[0]) == (0, 31) and list(n) == [5, 0] and list(total) == [10, 0]
