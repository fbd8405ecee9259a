"""Training rows as blocks of binned features, over which trees are grown level by level.

A tree needs only the bin of each value. Eight bytes a row and a label stay in memory where the rows
themselves do not, and each level of a tree costs one pass that adds up sums per node and bin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.functions.forest import binned

#: Bits that hold the bin of one feature, and how many bins that allows.
BIN_BITS = 5
BINS = 1 << BIN_BITS
#: Rows by which the places of cuts are chosen.
CUT_ROWS = 50_000
#: Rows handled at once; their sums stay in the processor's cache.
BLOCK_ROWS = 1 << 16


def feature_cuts(rows: DataFrame, features: list[str], bins: int = BINS) -> list[list[float]]:
    """Values after which each feature may be split: all of a narrow range of whole numbers, else quantiles."""
    shares = [i / bins for i in range(1, bins)]
    found = rows.agg(*[F.struct(F.min(c).alias("least"), F.max(c).alias("most"), F.percentile_approx(c, shares).alias("cuts")).alias(f"f{i}")
                       for i, c in enumerate(features)]).first()
    return [[float(v) for v in (range(least, most) if most - least < bins else sorted({*cuts} - {most}))] for least, most, cuts in found]


def middle_cuts(rows: DataFrame, features: list[str]) -> list[list[float]]:
    """Middles between neighbouring values after which each feature may be split, with about as many rows in each bin.

    The cuts only say where a split may lie, so they are placed by up to about `CUT_ROWS` rows, chosen by their hash.
    """
    few = F.pmod(F.xxhash64(*features), F.lit(max(1, -(-rows.count() // CUT_ROWS)))) == 0
    values = rows.where(few).select(*features).toPandas()
    return [_middles(*np.unique(values[c].to_numpy(dtype=float), return_counts=True)) for c in features]


def _middles(value: np.ndarray, count: np.ndarray) -> list[float]:
    middle, before = (value[:-1] + value[1:]) / 2, count.cumsum()
    if len(middle) < BINS:
        return middle.tolist()
    share = before[-1] / BINS
    wanted, out = share, []
    for at, (here, further) in enumerate(zip(before, before[1:])):
        if abs(here - wanted) < abs(further - wanted):
            out.append(float(middle[at]))
            wanted += share
    return out


def binned_blocks(rows: DataFrame, features: list[str], label: str, cuts: list[list[float]]) -> RDD:
    """The rows as cached blocks of bins and labels.

    The bins of two features share one number, the first in its lower bits.
    """
    pairs = (len(features) + 1) // 2

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def block() -> pa.RecordBatch:
            columns = [np.concatenate(column, axis=-1).tobytes() for column in zip(*held)]
            return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["bins", "label"])

        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy().astype(float) for c in features])
            bins = np.zeros((2 * pairs, len(x)), np.uint16)
            bins[:len(features)] = binned(x, cuts).T
            held.append((bins[::2] | bins[1::2] << BIN_BITS, batch.column("_label").to_numpy().astype(np.int8)))
            n += len(x)
            if n >= BLOCK_ROWS:
                yield block()
                held, n = [], 0
        if n:
            yield block()

    # One even part for each core: a pass is so short that starting further tasks would take most of its time.
    parts = rows.sparkSession.sparkContext.defaultParallelism
    packed = (rows.select(*features, F.col(label).alias("_label")).repartition(parts, *features).mapInArrow(pack, "bins binary, label binary"))
    return packed.rdd.map(lambda r: (np.frombuffer(r[0], np.uint16).reshape(pairs, -1), np.frombuffer(r[1], np.int8))) \
        .persist(StorageLevel.MEMORY_AND_DISK)


def _beyond(bins: np.ndarray, feature: int, cut: int) -> np.ndarray:
    """Whether each row's bin of the feature lies after the cut."""
    pair = bins[feature // 2]
    return pair > (cut << BIN_BITS | BINS - 1) if feature % 2 else pair & BINS - 1 > cut


def descend(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """The place of each row among the nodes of level `depth`, in a complete tree given in level order."""
    place = np.zeros(bins.shape[1], np.uint16)
    for level in range(depth):
        first = (1 << level) - 1
        right = _beyond(bins, int(feature[first]), int(cut[first]))
        for node in range(1, 1 << level):
            right = np.where(place == node, _beyond(bins, int(feature[first + node]), int(cut[first + node])), right)
        place = (place << 1) | right
    return place


def bin_sums(bins: np.ndarray, place: np.ndarray, nodes: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum of `weights` (or number of rows) by feature, node and bin, for at most 64 nodes."""
    start = place << 2 * BIN_BITS
    both = [np.bincount(start | pair, weights, nodes * BINS * BINS).reshape(nodes, BINS, BINS) for pair in bins]
    return np.stack([pair.sum(axis=axis) for pair in both for axis in (1, 2)])


def sisters(part: np.ndarray, parents: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sums of both children of each parent node, given those of one child: the right one where `right` is true."""
    rest, right = parents - part, right[:, None]
    return np.stack([np.where(right, rest, part), np.where(right, part, rest)], axis=2).reshape(len(part), -1, part.shape[-1])


def best_splits(count: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each node the feature and bin after which a split reduces variance most, and both children's counts and totals.

    `count` and `total` are sums by feature, node and bin. A node that nothing
    separates sends all its rows to the left.
    """
    left, left_total = count.cumsum(axis=2), total.cumsum(axis=2)
    n, s = left[0, :, -1], left_total[0, :, -1]
    right, right_total = n[:, None] - left, s[:, None] - left_total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((left > 0) & (right > 0), left_total ** 2 / left + right_total ** 2 / right - (s ** 2 / n)[:, None], 0.0)
    nodes = np.arange(len(n))
    by_node = gain.transpose(1, 0, 2).reshape(len(n), -1)
    best = by_node.argmax(axis=1)
    split = by_node[nodes, best] > 1e-9 * np.maximum(n, 1)
    feature, cut = np.where(split, best // BINS, 0), np.where(split, best % BINS, BINS - 1)
    children = [np.stack([side[feature, nodes, cut], whole - side[feature, nodes, cut]], axis=1).ravel() for side, whole in ((left, n), (left_total, s))]
    return feature, cut, *children
