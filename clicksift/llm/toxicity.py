"""Score texts for toxicity after restoring disguised words."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.llm.components import saved
from clicksift.llm.deobfuscation import SYMBOLS, CharacterModel, letter_codes
from clicksift.llm.words import slices, utf8

#: Labelled documents, at most, from which words are learned.
TRAINING_DOCUMENTS = 50_000
#: Least log-odds of a word's beginning, which harmless words may share.
BEGINNING_ODDS = 4.5
#: Score from which a text counts as toxic.
THRESHOLD = 0.3

_EDGES = ".,;:?\"'()[]{}<>#%&*=~-_/\\"
_SPACED = re.compile(r"(?<!\S)[a-z0-9@$!|+*](?:[ ._*-][a-z0-9@$!|+*]){2,}(?!\S)")
_REMEMBERED = 500_000  # tokens with a known weight in each task


def character_counts(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each three letters follow one another in all documents."""
    counts = np.zeros(SYMBOLS**3)
    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    for gram, n in texts.mapInArrow(_count_letters, "gram int, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    return counts.reshape((SYMBOLS,) * 3)


def toxic_words(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[dict[str, float], float]:
    """Words that set toxic documents apart, with their log-odds, and the log-odds of a text without any.

    `labels` holds an id and a 0 or 1; `TRAINING_DOCUMENTS` of its rows are used at most. Besides
    words, their first four and five letters are weighed, written with a star, as endings vary. A
    word must be commoner in toxic documents than chance explains, given how many words there are.
    Occurrences behind the same word count once, so that what copies of a document share is not
    mistaken for a sign.
    """
    context = documents.sparkSession.sparkContext
    key, label = labels.columns
    chosen = (labels.select(F.col(key).cast("long").alias("id"), F.col(label).cast("int").alias("toxic")).where("id is not null and toxic is not null")
              .groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    counts = (texts.select("text", "toxic").mapInArrow(_count_words, "word string, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 1 or word = ''"))
    counts = saved(counts)
    toxic, clean = next(((r.toxic, r.clean) for r in counts.where("word = ''").collect()), (0, 0))
    if not toxic or not clean:
        return {}, math.log((toxic + 0.5) / (clean + 0.5)) - 2
    least, rate = 2 * math.log(counts.count() + 1), toxic / (toxic + clean)

    def surprise(with_word: float, without: float) -> float:
        """Likelihood ratio of a word's share of toxic documents against the overall share."""
        n = with_word + without
        return 2 * (with_word * math.log(max(with_word, 0.5) / n / rate) + without * math.log(max(without, 0.5) / n / (1 - rate)))

    telling = counts.where("word <> ''").where(F.col("toxic") / toxic > 7 * F.col("clean") / clean).where(F.col("toxic") * -2 * math.log(rate) > least)
    candidates = {r.word: (r.toxic, r.clean) for r in telling.toLocalIterator()}
    witnesses = (texts.where("toxic > 0").select("text").mapInArrow(_find_words(context.broadcast(frozenset(candidates))), "word string, behind string")
                 .groupBy("word").agg(F.count_distinct("behind").alias("n")))
    odds = {}
    for word, n in witnesses.toLocalIterator():
        with_word, without = candidates[word]
        ratio = math.log((with_word + 0.5) / (toxic + 1)) - math.log((without + 0.5) / (clean + 1))
        if surprise(min(n, with_word), without) > least and (ratio > BEGINNING_ODDS or not word.endswith("*")):
            odds[word] = ratio
    return odds, math.log(toxic / clean)


def score_toxicity(documents: DataFrame, words: dict[str, float], prior: float, letters: np.ndarray, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Score every text from 0 to 1 by the toxic words in it, disguised ones included.

    Tokens with look-alike signs, repeated letters or separators, and single letters set apart, are
    read as lattices of letters; the likeliest path under a character model is the restored word.
    Letters set apart may spell several words, whose bounds the path sets too.
    Returns the id and `score`, one row per input row. Null and empty texts have no toxic words.
    """
    model = CharacterModel(letters, words)
    shared = documents.sparkSession.sparkContext.broadcast((model, words, prior))
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, prior = shared.value
        known: dict[str, tuple[str, float]] = {}

        def restored(token: str) -> tuple[str, float]:
            word = known.get(token)
            if word is None:
                if len(known) >= _REMEMBERED:
                    known.clear()
                word = known[token] = _restored(token, model, words)
            return word

        for batch in batches:
            scores = []
            for text in batch.column("text"):
                text = (text.as_py() or "").lower()
                found = {restored(token) for token in set(text.split())}
                for run in _SPACED.finditer(text):
                    found |= _spaced_words(run[0], model, words)
                total = prior + sum(weight for _, weight in found)
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, total)))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of `documents`; a quarter of the ids is held out from learning."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    words, prior = toxic_words(documents, labels.where(~held_out).select("doc_id", "toxic"))
    scores = score_toxicity(documents, words, prior, character_counts(documents))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def _restored(token: str, model: CharacterModel, words: dict[str, float]) -> tuple[str, float]:
    """The toxic word behind a token with its weight, or nothing."""
    core = token.strip(_EDGES)
    for text in (core, core.rstrip("!$|+@"), token):
        for word in _forms(text):
            if word in words:
                return word, words[word]
        if len(text) > 2:
            word = model.restore(text)
            if word in words:
                return word, words[word]
    return "", 0.0


def _spaced_words(run: str, model: CharacterModel, words: dict[str, float]) -> set[tuple[str, float]]:
    """Toxic words in a run of single letters, with their weights."""
    return {(word, words[word]) for text in {run, run.rstrip("!$|+@ ")} for word in model.restore(text).split() if word in words}


def _forms(word: str) -> tuple[str, ...]:
    """A word and its beginnings."""
    return (word, word[:5] + "*", word[:4] + "*") if len(word) > 5 else (word, word[:4] + "*") if len(word) > 4 else (word,)


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**3, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            codes = letter_codes(utf8(part.column("text"))[0])
            counts += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=len(counts))
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], ["gram", "n"])


def _plain(token: str) -> tuple[str, ...]:
    word = token.strip(_EDGES + "!")
    return _forms(word) if word.isalpha() else ()


def _find_words(shared):
    """Each occurrence of the given words with the token before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                tokens = (text.as_py() or "").lower().split()
                found = {(word, behind) for behind, token in zip(["", *tokens], tokens) for word in _plain(token) if word in shared.value}
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*found)], ["word", "behind"])

    return run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each plain word, by label; the empty word stands for all documents."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            counts[0 if toxic else 1].update({word for token in set((text.as_py() or "").lower().split()) for word in _plain(token)} | {""})
    words = list(counts[0].keys() | counts[1].keys())
    for start in range(0, len(words), 50_000):
        part = words[start : start + 50_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *(pa.array([c[w] for w in part], pa.int64()) for c in counts)], ["word", "toxic", "clean"])
