import numpy as np
import pytest

from clicksift.llm.whitening import whiten, whitened_embeddings

SCHEMA = "index string, embedding array<double>, vec_id long, n int"


def expected(vectors, components=4):
    """Per vector: exact deviation and the whitened components up to their sign."""
    x = [tuple(int(np.floor(256 * c)) for c in v) for v in vectors]
    fit = np.array(sorted(set(x)), object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = ((fit * n - sums) / n).astype(float)
    variance, direction = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variance)[:components]
    rows = np.array(x, object) * n - sums
    return n, (rows * rows).sum(axis=1), (rows / n).astype(float) @ direction[:, order] / np.sqrt(variance[order]), variance[order] / variance.sum()


def check(found, ids, vectors):
    n, deviation, whitened, explained = expected(vectors)
    k = len(explained)
    rows = sorted(found.collect(), key=lambda r: (r.vec_id, r.component))
    assert [(r.vec_id, r.component) for r in rows] == [(i, c + 1) for i in ids for c in range(k)]
    assert {r.n for r in rows} == {n} and {r.identity_error for r in rows} == {rows[0].identity_error} and 0 <= rows[0].identity_error < 1e-9
    assert [r.deviation for r in rows[::k]] == deviation.tolist()
    got = np.array([r.whitened for r in rows]).reshape(-1, k)
    got *= np.sign((got * whitened).sum(axis=0))
    assert np.abs(got - whitened).max() < 1e-7
    assert np.allclose([r.explained for r in rows[:k]], explained, rtol=1e-9)


def test_embeddings_table_equals_local_computation(spark, small_dir):
    rows = sorted(spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect())
    check(whitened_embeddings(spark, small_dir), [r.vec_id for r in rows], [r.embedding for r in rows])


def test_odd_rows_repeats_and_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("clicksift.llm.whitening.BLOCK_NUMBERS", 30)
    monkeypatch.setattr("clicksift.llm.whitening.TASK_BLOCKS", 3)
    rng = np.random.default_rng(3)
    vectors = [*(rng.normal(size=(150, 3)) * [3, 1, 0.2]).tolist(), *[[0.5, -0.001, 0.0]] * 80]
    odd = [None, [], [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1.0, 2.0], [1.0] * 4]
    rows = [("", v, i, 0) for i, v in enumerate(vectors)] + [(None, v, 1000 + i, None) for i, v in enumerate(odd)]
    check(whiten(spark.createDataFrame(rows, SCHEMA).repartition(6)), range(len(vectors)), vectors)


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_tables_without_variance(spark, vectors):
    rows = [("", v, i, 0) for i, v in enumerate(vectors)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 2 * sum(bool(v) for v in vectors)
    assert all((r.n, r.deviation, r.whitened, r.explained) == (1, 0, None, 0.0) for r in found)


def test_a_component_without_variance_has_no_value(spark):
    found = whiten(spark.createDataFrame([("", [float(i), 2.0 * i], i, 0) for i in range(9)], SCHEMA)).collect()
    assert {(r.component, r.whitened is None) for r in found} == {(1, False), (2, True)} and found[0].identity_error < 1e-9
