import numpy as np
import pytest

from clicksift.llm import embedding_duplicates as ed

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


def brute_force(rows, cosine=0.98):
    """Links and least reachable ids of all pairs of usable vectors with equal labels."""
    usable = {key: np.array(v, float) for key, v, label, _ in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    label = {key: x for key, _, x, _ in rows}
    linked = {key: set() for key, *_ in rows}
    for i, u in usable.items():
        for j, v in usable.items():
            if i < j and label[i] == label[j] and len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= cosine:
                linked[i].add(j)
                linked[j].add(i)
    out = {}
    for key in linked:
        seen, todo = {key}, [key]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        out[key] = (len(linked[key]), min(seen), min(seen) == key)
    return out


@pytest.mark.parametrize("tile", [1024, 9])
def test_links_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(ed, "TILE_VECTORS", tile)
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(40):
        centre = rng.normal(size=16) * rng.choice([1e-3, 1, 50])
        for _ in range(rng.integers(1, 9)):
            near = (centre + rng.normal(size=16) * np.abs(centre).mean() * rng.choice([0, 0.1, 0.2])).astype(np.float32)
            rows.append((near * rng.choice([1, 4])).tolist())
    rows += [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0] * 16, [1.0] * 3, [2.0] * 3]
    rows = [(i * 2 + 1, v, None if i % 17 == 0 else i % 2, "x") for i, v in enumerate(rows)]
    rows += [(5000 + i, [1.0] * 16, 0, None) for i in range(30)]
    found = ed.embedding_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.vec_id: tuple(r)[1:4] for r in found} == brute_force(rows)
    assert len(found) == len(rows)


def test_query_over_a_table_folder(spark, small_dir):
    rows = [(r.vec_id, r.embedding, r.label, None) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    assert {r.vec_id: tuple(r)[1:4] for r in ed.embedding_groups(spark, small_dir).collect()} == brute_force(rows)


def test_empty_table_missing_and_repeated_ids(spark):
    assert ed.embedding_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, [1.0, 0.0], 1, ""), (4, [1.0, 0.0], 1, ""), (4, [1.0, 0.0], 1, ""), (4, [0.0, 1.0], 1, "")]
    found = sorted(map(tuple, ed.embedding_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == [(4, 0, 4, True), (4, 1, 4, True), (4, 1, 4, True), (None, 0, None, False)]


def test_early_stop_changes_no_pair():
    rng = np.random.default_rng(0)
    a = rng.normal(size=(60, 32)) * np.linspace(3, 0.1, 32)
    b = a[::-1] + rng.normal(size=(60, 32)) * 0.05
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    assert (ed.reaching(a, b, np.eye(32), 0.98) == (unit(a) @ unit(b).T >= 0.98)).all()
