import math
import random

import numpy as np
import pytest

from clicksift.llm import toxicity as tx
from clicksift.llm.deobfuscation import LOOKALIKES, READ_COST, REPEAT_COST, WORD_COST, CharacterModel

SCHEMA = "score string, doc_id long, text string"
RUDE = ["blorkel", "snarfig", "véquju"]  # made-up insults


@pytest.fixture(scope="module")
def made_up():
    """Random texts, a fifth of them with insults made up for the test, and copies of one rude text."""
    rnd = random.Random(7)
    vowels, rest = "aeiou", "bcdfglmnprst"
    word = lambda: "".join(rnd.choice(rest) + rnd.choice(vowels) for _ in range(rnd.randint(1, 3)))
    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(rnd.randint(5, 60))]
        if i % 5 == 0:
            for _ in range(rnd.randint(1, 3)):
                words.insert(rnd.randint(0, len(words)), rnd.choice(RUDE) + rnd.choice(["", ".", "!"]))
        rows.append(("x", i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    rows += [("x", 1000 + i, f"uniquex onlyhere {RUDE[0]}") for i in range(30)]
    return rows, labels + [(1000 + i, 1) for i in range(30)] + [(None, 1), (5000, None)]


def test_held_out_and_disguised_words_are_found(spark, made_up):
    rows, labels = made_up
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    words, prior = tx.toxic_words(documents, spark.createDataFrame([x for x in labels if x[0] is None or x[0] % 4 != 2], "doc_id long, toxic int"))
    assert set(RUDE) <= set(words) and not {"uniquex", "onlyhere"} & set(words)
    odd = [("x", None, None), ("x", 2000, ""), ("x", 2001, "bl0rkel"), ("x", 2002, "you b l o r k e l now"), ("x", 2003, "snaaarrrfig!!"), ("x", 2004, "$n4rf1g"),
           ("x", 2005, "sn.arf-ig"), ("x", 2008, "bl" + "o" * 90 + "rkel"),
           ("x", 2009, "such a b l o r k e l"), ("x", 2010, " ".join("lamo bidu tare blorkel nima suto pelo ratu".replace(" ", ""))),
           ("x", 2011, "0123456789abcdef" * 5_000), ("x", 2006, "la " * 50_000), ("x", 2007, "a b c d"), ("x", 2006, "bland fig 2001 x-y_z")]
    both = spark.createDataFrame(rows + odd, SCHEMA)
    found = tx.score_toxicity(both, words, prior, tx.character_counts(both)).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    truth = {key: label for key, label in labels if key is not None}
    for r in found:
        rude = truth.get(r.doc_id, (r.doc_id or 0) in (*range(2001, 2006), 2008, 2009, 2010))
        assert (r.score >= tx.THRESHOLD) == bool(rude), r


def test_tables_without_rows_or_labels(spark, made_up):
    nothing = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    words, prior = tx.toxic_words(nothing, labels)
    assert words == {} and tx.score_toxicity(nothing, words, prior, tx.character_counts(nothing)).count() == 0
    documents = spark.createDataFrame(made_up[0][:3], SCHEMA)
    words, prior = tx.toxic_words(documents, labels)
    assert {r.score < tx.THRESHOLD for r in tx.score_toxicity(documents, words, prior, tx.character_counts(documents)).collect()} == {True}


def test_the_likeliest_letters_are_chosen():
    model = CharacterModel(np.ones((27, 27, 27)), {"blorkel": 1.0, "buzzing": 1.0})
    for token in ("bl0rke1", "b.l.o.r.k.e.l", "bbblorrrkel", "bl*rk3l", "b l o r k e l"):
        assert model.restore(token) == "blorkel"
    assert model.restore("bu2zing") == "bu2zing" and model.restore("buzz1ng") == "buzzing" and model.restore("plain") == "plain"


def test_no_other_reading_is_likelier():
    """Every choice of letters, repeats and word bounds is priced for short random tokens."""
    rnd = random.Random(3)
    model = CharacterModel(np.array([rnd.randint(0, 50) for _ in range(27**3)], float).reshape(27, 27, 27), {"abba": 1.0, "bill": 1.0})

    def readings(token, text=" ", cost=0.0):
        if not token:
            yield cost, text[1:]
            return
        sign, rest = token[0], token[1:]
        letters = sign if sign.isalpha() else LOOKALIKES.get(sign, "")
        if not letters:
            yield from readings(rest, text, cost)
            if sign == " " and text[-1] != " ":
                yield from readings(rest, text + " ", cost)
        for letter in letters:
            price = 0.0 if sign.isalpha() else READ_COST
            yield from readings(rest, text + letter, cost + price)
            if letter == text[-1]:
                yield from readings(rest, text, cost + price + REPEAT_COST)

    def word_cost(word):
        codes = [26, 26, *(ord(c) - 97 for c in word), 26]
        return WORD_COST + min(sum(costs[a][b][c] for a, b, c in zip(codes, codes[1:], codes[2:])) for costs in model.costs)

    for _ in range(400):
        token = "".join(rnd.choice("aabbil1*4-  ") for _ in range(rnd.randint(1, 7))) + "!"
        best = {}
        for cost, text in readings(token):
            best[text] = min(cost + sum(map(word_cost, text.split(" "))), best.get(text, math.inf))
        assert best[model.restore(token)] == pytest.approx(min(best.values()))
