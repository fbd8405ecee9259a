"""Full-batch (or mini-batch) gradient descent for linear classifiers.

The rows are kept as blocks of numbers, each column as narrow as its values
allow. An iteration is one pass over them: every task sums its rows' gradient
contributions a block at a time, and only the summed vector (one number per
feature plus a row count) reaches the driver. Nothing proportional to the data
leaves the executors.

Update rule, from w = 0, for t = 1 .. iterations::

    eta = step / sqrt(t)
    g   = mean over rows of the loss gradient at w
    w   = w * (1 - eta * regParam) - eta * g          (L2 penalty)

and the loop stops after t > 1 once ``|w_new - w| < 0.001 * max(|w_new|, 1)``.
The logistic gradient is ``(sigmoid(w.x) - y) x``; the hinge subgradient is
``-s x`` when ``s (w.x) < 1`` with ``s = 2y - 1``, else 0.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

LOSSES = ("logistic", "hinge")
CONVERGENCE_TOL = 0.001


def _sql_name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _narrow(column: np.ndarray) -> np.ndarray:
    """The same numbers in the narrowest type that holds them."""
    if column.dtype.kind != "i" or not len(column):
        return column
    return column.astype(np.result_type(np.min_scalar_type(column.min()), np.min_scalar_type(column.max())))


def _blocks(rows: DataFrame, columns: Sequence[str], filters: Sequence[str]) -> RDD:
    """The rows as cached blocks: one array for each column and each filter. Rows that lack a value are left out."""
    whole = {name for name, kind in rows.dtypes if kind in ("tinyint", "smallint", "int", "bigint")}
    present = rows.where(" AND ".join(f"{_sql_name(c)} IS NOT NULL" for c in columns))
    picked = present.selectExpr(*[_sql_name(c) if c in whole else f"CAST({_sql_name(c)} AS DOUBLE)" for c in columns],
                                *[f"coalesce({f}, FALSE)" for f in filters])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = [_narrow(column.to_numpy(zero_copy_only=False)) for column in batch.columns]
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block, protocol=5)], pa.binary())], ["block"])

    return picked.mapInArrow(pack, "block binary").rdd.map(lambda r: pickle.loads(r[0])).persist(StorageLevel.MEMORY_AND_DISK)


def _multiplier(loss: str, margin: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per-row factor m such that the row's gradient is m * x."""
    if loss == "logistic":
        with np.errstate(over="ignore"):
            return 1.0 / (1.0 + np.exp(-margin)) - y
    sign = 2.0 * y - 1.0
    return np.where(sign * margin < 1.0, -sign, 0.0)


def _apply_regulariser(w: list[float], g: list[float], eta: float, reg_param: float,
                       reg_type: str | None) -> list[float]:
    if reg_type in (None, "none", "None"):
        return [wi - eta * gi for wi, gi in zip(w, g)]
    if reg_type == "l2":
        return [wi * (1.0 - eta * reg_param) - eta * gi for wi, gi in zip(w, g)]
    if reg_type == "l1":
        shrink = eta * reg_param
        out = []
        for wi, gi in zip(w, g):
            v = wi - eta * gi
            out.append(math.copysign(max(0.0, abs(v) - shrink), v))
        return out
    raise ValueError(f"unknown regType {reg_type!r}")


@dataclass
class DescentSpec:
    """One linear fit: which columns, which loss, which rows, which settings.

    ``row_filter`` is a SQL condition selecting the fit's rows (all rows when
    None), such as ``fold <> 2`` for a cross-validation fold.
    """

    features: Sequence[str]
    loss: str
    iterations: int = 100
    step: float = 0.1
    reg_param: float = 0.0
    reg_type: str | None = "l2"
    mini_batch_fraction: float = 1.0
    seed: int = 42
    row_filter: str | None = None

    def __post_init__(self) -> None:
        if self.loss not in LOSSES:
            raise ValueError(f"loss must be one of {LOSSES}")
        if not 0.0 < self.mini_batch_fraction <= 1.0:
            raise ValueError("miniBatchFraction must lie in (0, 1]")
        if self.iterations < 0:
            raise ValueError("iterations must not be negative")


def gradient_descent_many(rows: DataFrame, label_col: str, specs: Sequence[DescentSpec]) -> list[list[float]]:
    """Run several gradient-descent fits in lockstep, one aggregate pass per iteration.

    Each pass computes, for every fit still running, its row count and
    gradient sum over its own rows (its ``row_filter`` and, for mini-batches,
    a seeded Bernoulli sample). Fits stop independently (iteration limit or
    convergence). Cross-validation folds or several requested runs thus cost
    one scan per iteration instead of one per fit and iteration.
    """
    states = [{"w": [0.0] * len(s.features), "done": s.iterations == 0} for s in specs]
    max_iter = max((int(s.iterations) for s in specs), default=0)
    needed = sorted({c for s in specs for c in s.features})
    filters = sorted({s.row_filter for s in specs if s.row_filter})
    places = [[needed.index(c) for c in s.features] for s in specs]
    blocks = _blocks(rows, [*needed, label_col], filters)
    for t in range(1, max_iter + 1):
        active = [j for j, s in enumerate(specs) if not states[j]["done"] and t <= s.iterations]
        if not active:
            break
        fits = [(specs[j], states[j]["w"], places[j]) for j in active]

        def sums(part: int, held: Iterator[list[np.ndarray]], t: int = t, fits: list = fits) -> Iterator[np.ndarray]:
            total = np.zeros((len(fits), len(needed) + 1))
            for number, block in enumerate(held):
                x, y = np.stack([c.astype(float) for c in block[:len(needed)]]), block[len(needed)].astype(float)
                for k, (s, w, at) in enumerate(fits):
                    # Summed left to right in feature order.
                    factor = _multiplier(s.loss, sum(wi * x[i] for wi, i in zip(w, at)), y)
                    kept = np.ones(len(y), bool) if s.row_filter is None else block[len(needed) + 1 + filters.index(s.row_filter)]
                    if s.mini_batch_fraction < 1.0:
                        kept = kept & (np.random.default_rng([s.seed + t, part, number]).random(len(y)) < s.mini_batch_fraction)
                    total[k, :-1] += x @ np.where(kept, factor, 0.0)
                    total[k, -1] += np.count_nonzero(kept)
            yield total

        for j, added in zip(active, blocks.mapPartitionsWithIndex(sums).reduce(np.add)):
            s, st = specs[j], states[j]
            n = int(added[-1])
            if n == 0:
                continue
            g = [float(added[i]) / n for i in places[j]]
            eta = s.step / math.sqrt(t)
            w_new = _apply_regulariser(st["w"], g, eta, s.reg_param, s.reg_type)
            diff = math.sqrt(sum((a - b) ** 2 for a, b in zip(w_new, st["w"])))
            norm_new = math.sqrt(sum(a * a for a in w_new))
            st["w"] = w_new
            if t > 1 and diff < CONVERGENCE_TOL * max(norm_new, 1.0):
                st["done"] = True
    blocks.unpersist()
    return [st["w"] for st in states]


def gradient_descent(rows: DataFrame, feature_cols: Sequence[str], label_col: str, loss: str,
                     iterations: int = 100, step: float = 0.1, reg_param: float = 0.0,
                     reg_type: str | None = "l2", mini_batch_fraction: float = 1.0,
                     seed: int = 42) -> list[float]:
    """Fit weights (no intercept) by gradient descent; returns one weight per feature.

    With ``mini_batch_fraction`` below 1 each iteration uses a seeded Bernoulli
    sample of the rows; an iteration whose sample is empty leaves w unchanged.
    """
    spec = DescentSpec(list(feature_cols), loss, int(iterations), step, reg_param, reg_type,
                       mini_batch_fraction, seed)
    return gradient_descent_many(rows, label_col, [spec])[0]
