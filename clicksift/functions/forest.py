"""Hard votes of a fitted forest, whose trees reach each worker once.

Deep trees grow with the rows they were fitted on. Left inside the column expressions, they would be
sent and unpacked with every task; here they are flat arrays in a broadcast variable.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share_forest(nodes: DataFrame) -> Broadcast:
    """Broadcast the trees of a forest, given as the node table that Spark ML saves."""
    node = nodes.select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
                        F.col("nodeData.split.featureIndex").alias("feature"),
                        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas()
    node = node.sort_values(["treeID", "id"], ignore_index=True)
    at = node.index.to_numpy()
    roots = np.flatnonzero(node["id"] == 0)
    root = roots[node["treeID"].rank(method="dense").to_numpy(int) - 1]
    inner = (node["leftChild"] >= 0).to_numpy()
    # Both sides of a leaf lead to itself.
    left, right = (np.where(inner, root + node[side].to_numpy(), at).astype(np.int32) for side in ("leftChild", "rightChild"))
    feature = np.where(inner, node["feature"], 0).astype(np.int32)
    return nodes.sparkSession.sparkContext.broadcast(
        (roots, inner, feature, node["threshold"].fillna(0.0).to_numpy(), left, right, node["prediction"].to_numpy()))


def share_branches(branches: DataFrame, top: Broadcast) -> Broadcast:
    """Broadcast the branches that continue the leaves of the forest `top` (see `operators.forest_branches`)."""
    table = branches.toArrow()
    flat = lambda name: np.concatenate([np.zeros(0, np.int32), *(c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks)])
    count = lambda name: np.concatenate([np.zeros(0, np.int64), *(c.value_lengths().to_numpy() for c in table.column(name).chunks)]).astype(np.int64)
    below, nodes, held = flat("below"), count("below"), count("leaves")
    start = np.cumsum(nodes) - nodes
    branch = np.full(len(top.value[-1]), -1, np.int32)
    branch[flat("leaves")] = np.repeat(start - np.cumsum(held) + held, held) + np.arange(held.sum())
    below = np.where(below > 0, below + np.repeat(start, nodes), 0).astype(np.int32)
    return branches.sparkSession.sparkContext.broadcast(
        (branch, below, flat("feature").astype(np.int8), flat("cut").astype(np.int8), flat("positive").astype(bool)))


def binned(x: np.ndarray, cuts: list[list[float]]) -> np.ndarray:
    """For each value, the number of its feature's cuts that lie below it."""
    return np.column_stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)]).astype(np.int8)


def leaves(forest: tuple, x: np.ndarray, root: int, rows: np.ndarray | None = None) -> np.ndarray:
    """The leaf that each row (or each of those numbered `rows`) reaches from `root`."""
    _, _, feature, threshold, left, right, _ = forest
    values, start = x.ravel(), (np.arange(len(x)) if rows is None else rows) * x.shape[1]
    node = np.full(len(start), root, np.int32)
    while True:
        # Single numbers are taken from flat arrays several times faster than by row and column.
        low = values.take(start + feature.take(node)) <= threshold.take(node)
        further = np.where(low, left.take(node), right.take(node))
        if np.array_equal(further, node):
            return node
        node = further


def _branch_votes(branches: tuple, bins: np.ndarray, leaf: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """Replace the vote of each leaf that has a branch by that of the branch."""
    branch, below, feature, cut, positive = branches
    node = branch.take(leaf)
    some = np.flatnonzero(node >= 0)
    node = node.take(some)
    width, flat = bins.shape[1], bins.ravel()
    going = np.flatnonzero(below.take(node))
    here, start = node.take(going), some.take(going) * width
    while len(going):
        here = below.take(here) + (flat.take(start + feature.take(here)) > cut.take(here))
        inner = below.take(here) > 0
        ended = ~inner
        node[going[ended]] = here[ended]
        going, here, start = going[inner], here[inner], start[inner]
    votes[some] = positive.take(node)
    return votes


def majority_vote(forest: Broadcast, features: list[str], branches: Broadcast | None = None, cuts: list[list[float]] | None = None) -> Column:
    """1 where more than half the trees say 1, else 0."""

    @F.pandas_udf("int")
    def vote(*columns: pd.Series) -> pd.Series:
        roots, *_, value = forest.value
        x = np.column_stack([c.to_numpy(dtype=float) for c in columns])
        bins = None if branches is None else binned(x, cuts)
        votes = np.zeros(len(x), int)
        for root in roots:
            leaf = leaves(forest.value, x, root)
            said = value[leaf] > 0.5
            votes += said if branches is None else _branch_votes(branches.value, bins, leaf, said)
        return pd.Series((2 * votes > len(roots)).astype(np.int32))

    return vote(*features)
