"""Small decision trees given as lists, scored a batch of rows at a time.

A tree is a complete binary tree in level order: node ``i`` sends a row to node ``2i + 1`` when
its feature is at most the node's threshold, else to ``2i + 2``; what would come after the last
inner node are the leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tree:
    weight: float
    split_features: list[int]
    thresholds: list[float]
    leaves: list[float]

    def __post_init__(self) -> None:
        leaves = len(self.leaves)
        if not len(self.split_features) == len(self.thresholds) == leaves - 1 or leaves & (leaves - 1):
            raise ValueError("a complete tree has a power of two leaves and one inner node fewer")


def _tree_sum(trees: list[Tree], features: list[str | Column], votes: bool) -> Column:
    """Sum over the trees of their (weighted) values, or of votes of -1 and 1.

    A whole batch of rows walks down one tree at a time. Nested SQL conditions grow beyond what
    Spark compiles at about a hundred trees, and are then far slower.
    """
    forest = [(1.0 if votes else float(t.weight), np.array(t.split_features), np.array(t.thresholds, dtype=float),
               np.array([2 * v - 1 for v in t.leaves] if votes else t.leaves, dtype=float)) for t in trees]

    @F.pandas_udf("double")
    def tree_sum(*columns: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in columns])
        # Single numbers are taken from flat arrays several times faster than by row and column.
        values, start = x.ravel(), np.arange(len(x)) * x.shape[1]
        total = np.zeros(len(x))
        for weight, feature, threshold, leaves in forest:
            node = np.zeros(len(x), dtype=int)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + 2 - (values.take(start + feature.take(node)) <= threshold.take(node))
            total += weight * leaves[node - len(feature)]
        return pd.Series(total)

    return tree_sum(*features)


def boosted_score(trees: list[Tree], features: list[str | Column]) -> Column:
    """Sum of tree weight times tree value."""
    return _tree_sum(trees, features, votes=False)


def vote_margin(trees: list[Tree], features: list[str]) -> Column:
    """Trees that give 1 minus trees that give 0."""
    return _tree_sum(trees, features, votes=True)
