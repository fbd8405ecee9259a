"""The deeper levels of a random forest, grown branch by branch.

Near the root, a tree has few nodes with many rows each, and a level costs one pass over all rows.
Further down there are so many nodes that their statistics outgrow the rows themselves. There, the
rows of each branch are brought together instead, and one task grows the branch to its end.

Rows are drawn for a branch as for any tree of a forest: each as often as a Poisson number with mean
1, taken from a hash of the row, so that a repeated task draws the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.functions.forest import binned, leaves
from clicksift.operators.binned_rows import BIN_BITS, feature_cuts

#: Leaves next to each other whose branches are grown together, to save calls for small ones.
BUNDLE = 16
#: Drawn rows that a task holds before it hands them on, those of each bundle as one block.
HELD_ROWS = 1 << 21
_DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

BRANCH_SCHEMA = "leaves array<int>, below array<int>, feature array<tinyint>, cut array<tinyint>, positive array<boolean>"


def grow_branches(rows: DataFrame, features: list[str], label: str, top: Broadcast, cuts: list[list[float]], depth: int, seed: int) -> DataFrame:
    """Grow every mixed leaf of the forest `top` by up to `depth` levels (columns as in `BRANCH_SCHEMA`).

    Each result row holds the branches of some leaves. Their roots are its first nodes, in the order
    of `leaves`; an inner node's children are at `below` and the place after it, a leaf has 0 there.
    """
    width = len(features)
    if width * BIN_BITS > 63:
        raise ValueError("too many features for one number")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots, *_, value = top.value
        mixed = (value > 0) & (value < 1)
        held, n = [], 0
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy().astype(float) for c in features])
            cell = packed(binned(x, cuts))
            y, row = batch.column("label").to_numpy(), batch.column("row").to_numpy().view(np.uint64)
            for tree, root in enumerate(roots):
                drawn = np.searchsorted(_DRAWN, _uniform(row, seed + tree), side="right")
                kept = np.flatnonzero(drawn)
                leaf = leaves(top.value, x, root, kept)
                going = mixed.take(leaf)
                leaf, kept = leaf[going], kept[going]
                held.append((leaf, cell.take(kept), (2 * drawn.take(kept) + y.take(kept)).astype(np.int8)))
                n += len(kept)
            if n >= HELD_ROWS:
                yield _blocks(held)
                held, n = [], 0
        if n:
            yield _blocks(held)

    def grow(table: pa.Table) -> pa.Table:
        leaf, cell, drawn = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("leaf", np.int32), ("cell", np.int64), ("drawn", np.int8)))
        held, node = np.unique(leaf, return_inverse=True)
        nodes = grow_trees(cell, width, drawn & 1, drawn >> 1, node, len(held), depth, np.random.default_rng([seed, int(held[0])]))
        return pa.table([pa.array([c], t.type) for c, t in zip((held.astype(np.int32), *nodes), branch_fields)], names=[t.name for t in branch_fields])

    branch_fields = [pa.field("leaves", pa.list_(pa.int32())), pa.field("below", pa.list_(pa.int32())), pa.field("feature", pa.list_(pa.int8())),
                     pa.field("cut", pa.list_(pa.int8())), pa.field("positive", pa.list_(pa.bool_()))]
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    dealt = (rows.select(*features, F.col(label).cast("int").alias("label"), F.xxhash64(*features, label).alias("row"))
             .mapInArrow(deal, "bundle int, leaf binary, cell binary, drawn binary"))
    # Branches differ in size and take much longer to grow than to read, so they are dealt to many tasks.
    return dealt.repartition(8 * parallel, "bundle").groupBy("bundle").applyInArrow(grow, BRANCH_SCHEMA)


def _blocks(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Drawn rows (leaf, cell, times drawn and label) with those of each bundle of leaves in one block."""
    columns = [np.concatenate(column) for column in zip(*held)]
    bundle = columns[0] // BUNDLE
    # Small whole numbers are sorted in a few passes.
    order = np.argsort(bundle.astype(np.min_scalar_type(int(bundle.max()))), kind="stable")
    bundle = bundle[order]
    first = np.flatnonzero(np.diff(bundle, prepend=-1))
    blocks = [pa.array([part.tobytes() for part in np.split(column[order], first[1:])], pa.binary()) for column in columns]
    return pa.RecordBatch.from_arrays([pa.array(bundle[first].astype(np.int32)), *blocks], ["bundle", "leaf", "cell", "drawn"])


def packed(bins: np.ndarray) -> np.ndarray:
    """The bins of each row in one number."""
    return (bins.astype(np.int64) << BIN_BITS * np.arange(bins.shape[1])).sum(axis=1)


def _uniform(row: np.ndarray, seed: int) -> np.ndarray:
    """Numbers from 0 to 1 that differ with the row and the seed."""
    x = row ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ x >> np.uint64(30)) * np.uint64(factor)
    return (x ^ x >> np.uint64(31)) / 2.0 ** 64


def _bin_of(cell: np.ndarray, feature: np.ndarray) -> np.ndarray:
    return cell >> BIN_BITS * feature & (1 << BIN_BITS) - 1


def grow_trees(cell: np.ndarray, width: int, y: np.ndarray, weight: np.ndarray, node: np.ndarray, n_roots: int, depth: int,
               rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow trees level by level by Gini impurity, each split chosen among the square root of all features.

    `cell` holds the packed bins of `width` features, `node` the tree of each row. Returns for each node: the place
    of its children (0 for a leaf), the feature and bin after which it splits, and the class.
    """
    weight = weight.astype(float)
    one = weight * y
    levels, first, n = [], 0, n_roots
    for level in range(depth + 1):
        total, ones = np.bincount(node, weight, n), np.bincount(node, one, n)
        below, feature, cut = np.zeros(n, np.int32), np.zeros(n, np.int8), np.zeros(n, np.int8)
        levels.append((below, feature, cut, 2 * ones > total))
        going = np.flatnonzero((ones > 0) & (ones < total)) if level < depth else []
        if not len(going):
            break
        # Rows of finished nodes are left out.
        place = np.full(n, -1)
        place[going] = np.arange(len(going))
        node = place[node]
        kept = np.flatnonzero(node >= 0)
        cell, one, weight, node = cell[kept], one[kept], weight[kept], node[kept]
        feature[going], cut[going], split = _best_splits(cell, width, one, weight, node, total[going], ones[going], rng)
        chosen = going[split]
        first += n
        below[chosen] = first + 2 * np.arange(len(chosen))
        place = np.full(len(going), -1)
        place[split] = np.arange(len(chosen))
        right = _bin_of(cell, feature[going].astype(np.int64)[node]) > cut[going][node]
        node, n = np.where(place[node] >= 0, 2 * place[node] + right, -1), 2 * len(chosen)
        kept = np.flatnonzero(node >= 0)
        cell, one, weight, node = cell[kept], one[kept], weight[kept], node[kept]
        if not n:
            break
    return _pruned(*(np.concatenate(column) for column in zip(*levels)), n_roots)


def _best_splits(cell: np.ndarray, width: int, one: np.ndarray, weight: np.ndarray, node: np.ndarray, total: np.ndarray, ones: np.ndarray,
                 rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and bin of each node's best split, and whether it separates anything."""
    n, bins = len(total), 1 << BIN_BITS
    chosen = np.argsort(rng.random((n, width), np.float32), axis=1)[:, :math.ceil(math.sqrt(width))]
    # The purer both sides are, the larger the sum of squared ones over rows; without a split it is `least`.
    least = ones ** 2 / total
    best, feature, cut = least + 1e-9 * total, np.zeros(n, np.int8), np.zeros(n, np.int8)
    for of in chosen.T:
        key = node * bins + _bin_of(cell, of[node])
        left = np.bincount(key, weight, n * bins).reshape(n, bins).cumsum(axis=1)[:, :-1]
        left_ones = np.bincount(key, one, n * bins).reshape(n, bins).cumsum(axis=1)[:, :-1]
        right = total[:, None] - left
        score = left_ones ** 2 / np.maximum(left, 1) + (ones[:, None] - left_ones) ** 2 / np.maximum(right, 1)
        where = score.argmax(axis=1)
        top = score[np.arange(n), where]
        better = top > best
        best[better], feature[better], cut[better] = top[better], of[better], where[better]
    return feature, cut, best > least + 1e-9 * total


def _pruned(below: np.ndarray, feature: np.ndarray, cut: np.ndarray, positive: np.ndarray, n_roots: int) -> tuple[np.ndarray, ...]:
    """Turn nodes whose leaves all give the same class into leaves, and drop what is below them."""
    while True:
        inner = np.flatnonzero(below)
        left, right = below[inner], below[inner] + 1
        same = (below[left] == 0) & (below[right] == 0) & (positive[left] == positive[right])
        if not same.any():
            break
        positive[inner[same]] = positive[left[same]]
        below[inner[same]] = 0
    held = np.zeros(len(below), bool)
    # A node only became a leaf once all below it were leaves, so these are all nodes still in use.
    held[:n_roots] = held[below[inner]] = held[below[inner] + 1] = True
    place = np.cumsum(held) - 1
    return np.where(below > 0, place[below], 0)[held].astype(np.int32), feature[held], cut[held], positive[held]
