import random
from collections import defaultdict

import pytest

from clicksift.llm import packing

SCHEMA = "doc_id long, text string, source string, length int, id string"


def check(rows, placed, capacity):
    """Every byte is placed once, nothing overlaps or overflows, and no sequence repeats a source or text."""
    by_doc, by_bin = defaultdict(list), defaultdict(list)
    for r in placed:
        by_doc[r.doc_id].append(r)
        if r.sequence_id is not None:
            by_bin[r.sequence_id].append(r)
    held = {key: (text, source) for key, text, source, *_ in rows}
    assert set(by_doc) == set(held)
    for key, pieces in by_doc.items():
        size, at = len((held[key][0] or "").encode()), 0
        for i, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (i, at)
            assert (r.sequence_id is None) == (size == 0)
            at += r.length
        assert at == size
    for pieces in by_bin.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.position):
            assert r.position == at
            at += r.length
        assert at <= capacity
        for values in ([held[r.doc_id][0] for r in pieces], [held[r.doc_id][1] for r in pieces if held[r.doc_id][1]]):
            assert len(values) == len(set(values))
    return len(by_bin)


@pytest.mark.parametrize("shard", [8000, 60])
def test_sequences_hold_everything_without_conflicts(spark, monkeypatch, shard):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", shard)
    rnd = random.Random(2)
    rows = [(i, "é" * rnd.randint(0, 70) + "x" * rnd.randint(0, 300), rnd.choice(["hot", None, *"abcdefgh"]), 1, "k") for i in range(400)]
    rows += [(1000, None, "a", None, None), (1001, "", None, None, None), (1002, "y" * 10_000, "hot", 1, "k"), (1003, "z" * 100, "hot", 1, "k")]
    rows += [(2000 + i, "same text", None, 1, "k") for i in range(30)]
    found = packing.pack(spark.createDataFrame(rows, SCHEMA).repartition(4), capacity=100).collect()
    check(rows, found, 100)


def test_best_fit_takes_the_tightest_compatible_sequence():
    bins = packing.Bins()
    assert bins.place(60, 1, 100) == (0, 100)
    assert bins.place(50, 2, 100) == (1, 100)
    assert bins.place(40, 1, 100) == (1, 50)  # the exact fit holds the same source
    assert bins.place(40, 4, 100) == (0, 40)
    assert bins.place(10, 2, 100) == (2, 100)


def test_unconstrained_packing_is_close_to_the_least_number_of_sequences(spark):
    rnd = random.Random(4)
    rows = [(i, f"{i}:".ljust(rnd.randint(10, 90), "t"), None, 1, "k") for i in range(500)]
    used = check(rows, packing.pack(spark.createDataFrame(rows, SCHEMA), capacity=100).collect(), 100)
    assert used <= 1.06 * sum(len(r[1]) for r in rows) / 100


def test_near_duplicates_of_other_sources_are_kept_apart(spark, scratch):
    """Invented texts, each with a copy whose last word differs."""
    rnd = random.Random(6)
    rows = []
    for i in range(20):
        text = " ".join(f"w{rnd.randrange(10**6)}" for _ in range(60))
        rows += [(2 * i, text + " end", f"a{i}", 1, "k"), (2 * i + 1, text + " fin", f"b{i}", 1, "k")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    placed = {r.doc_id: r.sequence_id for r in packing.packed_documents(spark, scratch).collect()}
    assert len(placed) == 40 and len(set(placed.values())) < 20
    assert all(placed[2 * i] != placed[2 * i + 1] for i in range(20))


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA)).collect() == []
