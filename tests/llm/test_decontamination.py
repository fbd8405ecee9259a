import hashlib
import random
import re

import pytest

from clicksift.llm import decontamination as dc
from clicksift.llm.suffix_automaton import SuffixAutomaton

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force(text, items, size=10):
    words = words_of(text)
    hit, met = set(), set()
    for name, item in items:
        item = words_of(item)
        runs = {tuple(item[i:i + size]) for i in range(max(1, len(item) - size + 1))} if item else set()
        for run in runs:
            for i in range(len(words) - len(run) + 1):
                if tuple(words[i:i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    met.add(str(name))
    return len(words), len(hit), sorted(met)


def made_up_rows(seed=3):
    """Texts over a tiny vocabulary, so that runs overlap in many ways, with passages copied in; made up for the test."""
    rnd = random.Random(seed)
    say = lambda n: [rnd.choice(["a", "b", "É", "the", "x1"]) for _ in range(n)]
    items = [(i, "-".join(say(rnd.choice([12, 15, 30])))) for i in range(25)]
    items += [(90, "only four words here"), (91, "a four words"), (92, ""), (93, None), (94, items[0][1]), (94, items[1][1])]
    rows = [(0, None), (1, ""), (2, "... !!"), (3, "only, FOUR words (here)"), (4, "say only four words here a four words")]
    for i in range(5, 80):
        text = say(rnd.randint(0, 60))
        if rnd.random() < 0.7:
            piece = words_of(rnd.choice(items)[1])
            cut = rnd.randint(0, 3)
            text[rnd.randint(0, len(text)):0] = piece[cut:cut + rnd.choice([9, 10, 14])]
        rows.append((i, " ".join(text)))
    return items, [*rows, (5, rows[-1][1]), (200, "word " * 50000 + items[2][1])]


@pytest.mark.parametrize("block", [500_000, 60])
def test_hits_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(dc, "BLOCK_WORDS", block)
    items, rows = made_up_rows()
    documents = spark.createDataFrame([(a, b, "z") for a, b in rows], "doc_id long, text string, items string")
    found = dc.contamination(documents.repartition(3), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == sorted((a, *brute_force(b, items)) for a, b in rows)


@pytest.mark.parametrize("block", [500_000, 60])
def test_removal_leaves_no_passage_and_touches_nothing_else(spark, monkeypatch, block):
    monkeypatch.setattr(dc, "BLOCK_WORDS", block)
    item = "one two three four five six seven eight nine ten eleven twelve"
    other = " ".join(f"o{i}" for i in range(15))
    clean = "Ünrelated text.\nOne two three four five six seven eight nine; " * 3
    rows = [("k", 1, clean), (None, 2, f"{clean}É {item.upper()}! {clean}"), ("x", 3, item), ("n", 4, None), ("m", 5, f"{other}, {clean} {item}")]
    documents = spark.createDataFrame(rows, "starts string, doc_id long, text string")
    found = dc.remove_contamination(documents, spark.createDataFrame([(1, item), (2, other)], "item_id long, text string"))
    assert found.columns == documents.columns
    assert {r.doc_id: (r.starts, r.text) for r in found.collect()} == {
        1: ("k", clean), 2: (None, f"{clean}É ! {clean}"), 4: ("n", None), 5: ("m", f", {clean} ")}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    row = dc.contamination(documents, nothing).first()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])
    assert dc.contamination(documents.limit(0), nothing).count() == 0


def test_query_over_a_table_folder(spark, small_dir):
    found = {r.doc_id: tuple(r)[1:] for r in dc.contaminated_documents(spark, small_dir).collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()]
    grams = {}
    for name, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            grams.setdefault(tuple(words[i:i + 10]), set()).add(str(name))
    assert min(len(words_of(text)) for _, text in items) >= 10
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        words, hit, met = words_of(row.text), set(), set()
        for i in range(len(words) - 9):
            if names := grams.get(tuple(words[i:i + 10])):
                hit.update(range(i, i + 10))
                met |= names
        digest = hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
        assert found[row.doc_id] == (len(words), len(hit), len(met), digest, bool(hit))


def test_automaton_tracks_the_longest_match():
    items = [("a", "abcabd"), ("b", "cab")]
    automaton = SuffixAutomaton(items, 3)
    text, state, length = "xabcababdcabx", 0, 0
    for end in range(1, len(text) + 1):
        state, length = automaton.step(state, length, text[end - 1])
        assert length == max(n for n in range(end + 1) if any(text[end - n:end] in item for _, item in items))
