import random
import re

import numpy as np
import pytest

from clicksift.llm import near_duplicates as nd
from clicksift.llm.components import connected_components
from clicksift.llm.minhash import super_minhash

SCHEMA = "doc_id long, text string, component_id string, n int"


def shingle_set(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    """Components of all pairs of texts with at least three quarters of their shingles in common."""
    sets = [shingle_set(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[root(i)] = min(key, least.get(root(i), key))
    return {key: (len(sets[i]), least[root(i)], least[root(i)] == key) for i, (key, _) in enumerate(rows)}


def made_up_texts():
    """Unrelated texts, edited copies, exact copies and odd rows, all made up for the test."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefgé") for _ in range(rnd.randint(1, 6)))
    texts = []
    for _ in range(40):
        base = [word() for _ in range(rnd.choice([3, 5, 40, 120, 400]))]
        texts.append(" ".join(base))
        for _ in range(rnd.randint(0, 6)):
            copy = list(base)
            for _ in range(rnd.randint(0, 5)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(" \n".join(copy) if rnd.random() < 0.3 else " ".join(copy).upper().replace("É", "é"))
    texts += [None, "", "  \t ", "one", "one", "a b c d e", "a b c d e f", "long " * 30000]
    rnd.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_texts()
    found = nd.near_duplicates(spark.createDataFrame([(a, b, "x", 1) for a, b in rows], SCHEMA).repartition(5))
    assert found.columns[:4] == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {r.doc_id: tuple(r)[1:4] for r in found.collect()} == brute_force(rows)


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(nd, "TILE_SETS", 7)
    rnd = random.Random(9)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(120):
        copy = list(base)
        for _ in range(rnd.randint(1, 4)):
            copy[rnd.randrange(60)] = f"x{rnd.random()}"
        rows.append((i, " ".join(copy)))
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: tuple(r)[1:4] for r in found.collect()} == brute_force(rows)


def test_empty_table_repeated_ids_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert nd.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(7, "a b c d e"), (7, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (None, None), (7, "q r s t u"), (9, "q r s t u")]
    found = sorted(map(tuple, nd.near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == sorted([(3, 1, 3, True), (7, 1, 3, False), (7, 1, 3, False), (7, 1, 3, False), (9, 1, 3, False),
                            (None, 1, 3, False), (None, 0, None, False)], key=str)


def test_signature_estimates_similarity_and_stops_early_without_change():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = pool[:2000], pool[1000:]
    both = super_minhash(np.concatenate([a, b]), np.array([0, 2000, 4000]), 256)
    assert abs((both[0] == both[1]).mean() - 1 / 3) < 0.1
    alone = super_minhash(b, np.array([0, 2000]), 256)
    assert (alone[0] == both[1]).all()  # a set's signature does not depend on its neighbours
    parts = [super_minhash(x, np.array([0, len(x)]), 64)[0] for x in (a[:50], a[50:55], a[:55])]
    assert (np.minimum(parts[0], parts[1]) == parts[2]).all()
    with pytest.raises(ValueError):
        super_minhash(a, np.array([0, 1]), 300)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 30)] + [(1, 1), (None, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 30)}
