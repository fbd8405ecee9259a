"""Boosted regression trees with squared-error loss on labels mapped to -1 and +1.

The first tree is fitted to the labels, each later one to twice what the trees before it leave over,
and counts with the learning rate. Every level of a tree is one pass over blocks of binned rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from clicksift.functions.trees import Tree
from clicksift.operators.binned_rows import best_splits, bin_sums, binned_blocks, descend, middle_cuts, sisters

#: Trees after which what is left over is worked out anew from the labels, so that it never depends on a long chain of steps.
RENEWED_EVERY = 20


def _reduced(left_over: np.ndarray, bins: np.ndarray, trees: list[tuple], depth: int) -> np.ndarray:
    for feature, cut, leaves in trees:
        left_over = left_over - leaves[descend(bins, feature, cut, depth)]
    return left_over


def fit_boosted_trees(rows: DataFrame, features: list[str], label: str, rounds: int, rate: float, depth: int) -> list[Tree]:
    """Fit `rounds` trees of up to `depth` levels to the rows."""
    cuts = middle_cuts(rows, features)
    blocks = binned_blocks(rows, features, label, cuts)
    trees, out, current, rows_by_bin = [], [], None, None
    for done in range(rounds):
        before = current
        if done % RENEWED_EVERY:
            current = before.map(lambda b, last=trees[-1:]: (b[0], _reduced(b[1], b[0], last, depth)))
        else:
            current = blocks.map(lambda b, all_trees=list(trees): (b[0], _reduced(2.0 * b[1] - 1.0, b[0], all_trees, depth)))
        current.persist(StorageLevel.MEMORY_AND_DISK)
        feature, cut = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for level in range(depth):
            # Of two sister nodes only the smaller is added up; the other has what is left of their parent.
            smaller = None if not level else n[1::2] < n[::2]

            def sums(part: Iterator[tuple], level: int = level, feature: np.ndarray = feature, cut: np.ndarray = cut,
                     smaller: np.ndarray | None = smaller, counted: bool = rows_by_bin is not None and not level) -> Iterator[np.ndarray]:
                total = 0
                for bins, left_over in part:
                    place = descend(bins, feature, cut, level)
                    if level:
                        kept = np.flatnonzero((place & 1) == smaller.astype(np.uint16).take(place >> 1))
                        bins, left_over, place = bins.take(kept, axis=1), left_over.take(kept), place.take(kept) >> 1
                    nodes = max(1, 1 << level >> 1)
                    total = total + np.stack([bin_sums(bins, place, nodes, left_over), *([] if counted else [bin_sums(bins, place, nodes)])])
                if not np.isscalar(total):
                    yield total

            added = current.mapPartitions(sums).reduce(np.add)
            if level:
                left_over, count = (sisters(part, whole, smaller) for part, whole in zip(added, (left_over, count)))
            else:
                # How many rows are in each bin is the same for every tree.
                rows_by_bin = added[1] if rows_by_bin is None else rows_by_bin
                left_over, count = added[0], rows_by_bin
            at, after, n, s = best_splits(count, left_over)
            feature, cut = np.concatenate([feature, at]), np.concatenate([cut, after])
            if before is not None and not level:
                before.unpersist()
        mean = np.divide(s, n, out=np.zeros(len(n)), where=n > 0)
        weight, leaves = (rate, 2 * mean) if done else (1.0, mean)
        trees.append((feature, cut, weight * leaves))
        # A node that is not split sends every value to the left.
        thresholds = [cuts[f][c] if c < len(cuts[f]) else sys.float_info.max for f, c in zip(feature, cut)]
        out.append(Tree(weight, [int(f) for f in feature], thresholds, [float(v) for v in leaves]))
    if current is not None:
        current.unpersist()
    blocks.unpersist()
    return out
