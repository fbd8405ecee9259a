import os
import random

import numpy as np

from clicksift.llm import importance as im

SCHEMA = "log_weight int, doc_id long, text string"


def made_up_documents(n=300):
    """Plain sentences, and junk of signs and repeats in every fifth row, made up for the test."""
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 5)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(rnd.randint(20, 200))]
        if i % 5 == 0:
            words = [w + rnd.choice(["###", "$$$"]) for w in words] if i % 10 else [w for w in words[:12] for _ in range(9)]
        rows.append((i, i, " ".join(words) + "."))
    return rows


def test_only_documents_unlike_the_target_go(spark):
    rows = [*made_up_documents(), (None, 1000, None), (1, 1001, ""), (2, None, "abc def."), (3, 1002, "word " + "abc, de. " * 9)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    target = spark.createDataFrame([(i,) for i in range(150) if i % 5] + [(None,), (7,)], "id long")
    found = im.importance_sample(documents, target)
    assert found.columns == documents.columns
    assert {(r.log_weight, r.doc_id) for r in found.collect()} == {r[:2] for r in rows if r[1] is None or r[1] % 5 or r[1] >= 1000}


def test_draws_vary_with_the_seed_and_the_size_is_exact(spark):
    documents = spark.createDataFrame([(1, i, "just as good.") for i in range(300)], SCHEMA)
    target = spark.createDataFrame([(i,) for i in range(150)], "id long")
    drawn = [{r.doc_id for r in im.importance_sample(documents, target, size=40, seed=seed).collect()} for seed in (1, 2, 1)]
    assert [len(x) for x in drawn] == [40] * 3 and drawn[0] == drawn[2] != drawn[1]
    assert im.importance_sample(documents, target, size=1000).count() == 300


def test_least_draw_is_the_nth_largest(spark):
    values = [float(x) for x in np.random.default_rng(0).normal(size=5000)] + [9.0] * 2000
    scored = spark.createDataFrame([(0.0, v) for v in values], "log_weight double, draw double").cache()
    for size in (1, 2000, 2001, 4321, 6999, 7000):
        assert im._least_drawn(scored, size) == sorted(values, reverse=True)[size - 1]


def test_empty_tables_keep_everything(spark):
    nothing = spark.createDataFrame([], "id long")
    assert im.importance_sample(spark.createDataFrame([], SCHEMA), nothing).count() == 0
    assert im.importance_sample(spark.createDataFrame([(1, 1, "### ###")], SCHEMA), nothing).count() == 1


def test_labelled_junk_is_left_out_of_a_table_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = im.quality_sample(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = {(r.quality, r.selected): r["count"] for r in scored.groupBy("quality", "selected").count().collect()}
    assert counts[1, True] >= 0.99 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] >= 0.95 * (counts[0, False] + counts.get((0, True), 0))
