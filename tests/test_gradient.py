"""Gradient descent against a plain Python version of the same rule."""

import math
import random

import numpy as np
import pytest

from clicksift.operators.gradient import _blocks, _narrow, DescentSpec, gradient_descent, gradient_descent_many


def brute_force(rows, loss, iterations, step, reg):
    w = [0.0] * (len(rows[0]) - 1)
    for t in range(1, iterations + 1):
        g = [0.0] * len(w)
        for *x, y in rows:
            m = sum(wi * xi for wi, xi in zip(w, x))
            if loss == "logistic":
                k = 1.0 / (1.0 + math.exp(-m)) - y
            else:
                s = 2 * y - 1
                k = -s if s * m < 1 else 0.0
            g = [gi + k * xi for gi, xi in zip(g, x)]
        g = [gi / len(rows) for gi in g]
        eta = step / math.sqrt(t)
        new = [wi * (1 - eta * reg) - eta * gi for wi, gi in zip(w, g)]
        diff = math.sqrt(sum((a - b) ** 2 for a, b in zip(new, w)))
        w = new
        if t > 1 and diff < 0.001 * max(math.sqrt(sum(a * a for a in w)), 1.0):
            break
    return w


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for _ in range(300):
        x = [rnd.uniform(-2, 2), rnd.uniform(-1, 3), float(rnd.randint(0, 5))]
        y = 1 if x[0] + 0.5 * x[1] - 0.3 * x[2] + rnd.gauss(0, 0.5) > 0 else 0
        out.append((*x, y))
    out.append((0.0, 0.0, 0.0, 1))  # a row with all-zero features
    return out


@pytest.mark.parametrize("loss,reg", [("logistic", 0.1), ("hinge", 0.01)])
def test_matches_brute_force(spark, rows, loss, reg):
    df = spark.createDataFrame(rows, "a double, b double, c double, y int").repartition(3).cache()
    got = gradient_descent(df, ["a", "b", "c"], "y", loss, iterations=20, step=0.1, reg_param=reg)
    want = brute_force(rows, loss, 20, 0.1, reg)
    assert got == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_lockstep_equals_separate_fits(spark, rows):
    data = [(*r, i % 3) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "a double, b double, c double, y int, fold int").cache()
    specs = [DescentSpec(["a", "b", "c"], "hinge", 10, 0.1, 0.01, row_filter=f"fold <> {i}") for i in range(3)]
    together = gradient_descent_many(df, "y", specs)
    for i in range(3):
        alone = gradient_descent(df.filter(f"fold <> {i}"), ["a", "b", "c"], "y", "hinge", 10, 0.1, 0.01)
        assert together[i] == pytest.approx(alone, rel=1e-12, abs=1e-15)


def test_minibatch_runs_and_is_repeatable(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, y int").coalesce(2).cache()
    a = gradient_descent(df, ["a", "b", "c"], "y", "logistic", 10, 0.1, 0.1, mini_batch_fraction=0.5)
    b = gradient_descent(df, ["a", "b", "c"], "y", "logistic", 10, 0.1, 0.1, mini_batch_fraction=0.5)
    assert a == b
    assert any(v != 0.0 for v in a)


def test_columns_are_held_as_narrow_as_their_values_allow():
    for values, width in (([0, 200], 1), ([-1, 200], 2), ([5, 70_000], 4), ([-1, 1 << 40], 8), ([0.5, 1.0], 8)):
        held = _narrow(np.array(values))
        assert held.itemsize == width and held.tolist() == values


def test_blocks_hold_what_the_fits_need(spark):
    """Sampled or not, a pass reads only these blocks; whole-number codes take a few bytes each."""
    rows = spark.range(20_000).selectExpr("id % 300 AS a", "CAST(id % 7 AS int) AS b", "if(id = 5, NULL, id % 2) AS y", "'text' AS other").coalesce(1)
    blocks = _blocks(rows, ["a", "b", "y"], ["b <> 3"]).collect()
    assert sum(len(block[0]) for block in blocks) == 19_999
    assert sum(column.nbytes for block in blocks for column in block) == 19_999 * 5
    assert all((block[3] == (block[1] != 3)).all() for block in blocks)
