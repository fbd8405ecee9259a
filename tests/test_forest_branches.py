"""Forests deeper than the levels that are grown by passes over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from clicksift.operators.forest_branches import BUNDLE, _blocks, feature_cuts, grow_trees, packed


def test_grown_trees_separate_all_that_differs():
    """Made-up bins whose class depends on two features together."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, 32, (4, 3000)).astype(np.uint8)
    y = ((x[0] > 12) ^ (x[1] > 20)).astype(np.int8)
    tree = rng.integers(0, 3, 3000)
    below, feature, cut, positive = grow_trees(packed(x.T), 4, y, np.ones(3000, np.int8), tree, 3, 25, rng)
    node = tree.copy()
    for _ in range(26):
        right = x[feature[node], np.arange(3000)] > cut[node]
        node = np.where(below[node] > 0, below[node] + right, node)
    assert (below[node] == 0).all() and (positive[node] == y).all()
    stump = grow_trees(packed(x.T), 4, y, np.ones(3000, np.int8), tree, 3, 0, rng)
    assert len(stump[0]) == 3 and not stump[0].any()


def test_drawn_rows_are_handed_on_as_one_block_for_each_bundle():
    """However many rows are drawn, Spark moves and sorts only as many as there are bundles."""
    rng = np.random.default_rng(5)
    held = [(rng.integers(0, 5 * BUNDLE, n).astype(np.int32), rng.integers(0, 1 << 40, n), rng.integers(0, 9, n).astype(np.int8)) for n in (4000, 3000)]
    blocks = _blocks(held).to_pylist()
    assert [b["bundle"] for b in blocks] == [0, 1, 2, 3, 4]
    leaf, cell, drawn = (np.concatenate([np.frombuffer(b[c], t) for b in blocks]) for c, t in (("leaf", np.int32), ("cell", np.int64), ("drawn", np.int8)))
    assert sorted(zip(leaf, cell, drawn)) == sorted(row for part in held for row in zip(*part))
    assert all((np.frombuffer(b["leaf"], np.int32) // BUNDLE == b["bundle"]).all() for b in blocks)


def test_cuts_lie_between_all_whole_numbers_of_a_narrow_range(spark):
    rows = spark.range(10_000).select((F.col("id") % 7).alias("day"), "id", F.lit(4).alias("same"))
    day, wide, same = feature_cuts(rows, ["day", "id", "same"])
    assert day == [0, 1, 2, 3, 4, 5] and same == []
    assert len(wide) == 31 and wide == pytest.approx([10_000 * i / 32 for i in range(1, 32)], abs=5)
