"""Select documents like a trusted target set by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clicksift.llm.components import saved
from clicksift.llm.words import ALPHANUMERIC, NOT_SPACE, mixed, slices, split_words

#: Hash buckets for single tokens, and as many for pairs of tokens.
BUCKETS = 1 << 13
#: Labelled documents, at most, from which the target's model is taken.
TARGET_DOCUMENTS = 20_000
#: Grams seen at the corpus' own rate that the target's model starts from in each bucket, so that
#: rare grams, which tell little, hardly count.
PRIOR_GRAMS = 50
#: By default, documents up to this much less likely (as a logarithm) under the target's model are wanted.
MARGIN = 8.0

_KINDS = ALPHANUMERIC.astype(np.uint8) + 2 * (NOT_SPACE & ~ALPHANUMERIC).astype(np.uint8)


def importance_weights(documents: DataFrame, target_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Logarithm of how much likelier each hashed gram is in the target than in all documents.

    The corpus is counted whole; the target is the documents with an id in `target_ids`, of which
    `TARGET_DOCUMENTS` are used at most. Without a target, all weights are 0.
    """
    wanted = target_ids.select(F.col(target_ids.columns[0]).cast("long").alias("id")).where("id is not null").distinct()
    chosen = wanted.orderBy(F.xxhash64("id"), "id").limit(TARGET_DOCUMENTS).withColumn("target", F.lit(True))
    texts = (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
             .join(F.broadcast(chosen), "id", "left").select("text", F.col("target").isNotNull().alias("target")))
    counts = np.zeros((2, 2 * BUCKETS))
    for row in texts.mapInArrow(_count, "gram int, raw long, target long").groupBy("gram").agg(F.sum("raw"), F.sum("target")).collect():
        counts[:, row[0]] = row[1:]
    raw, target = counts.reshape(2, 2, BUCKETS)  # single tokens and pairs are models of their own
    share = (raw + 1) / (raw + 1).sum(axis=1, keepdims=True)
    expected = share * target.sum(axis=1, keepdims=True)
    return np.log((target + PRIOR_GRAMS) / (expected + PRIOR_GRAMS)).reshape(-1)


def importance_sample(documents: DataFrame, target_ids: DataFrame, size: int | None = None, seed: int = 0,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw documents without replacement in proportion to their importance weight.

    A document's weight is the ratio of its likelihoods under two generative models of hashed
    tokens and token pairs: one of the target texts, one of all texts. Tokens are signs as they are
    and words by their form: capitals, digits, length, and whether they repeat the last word. Which
    words they are does not count, as that tells languages and topics apart. Gumbel noise is added to the logarithm of the weight and the `size` largest sums are drawn; by default, as
    many as have a logarithm above `-MARGIN`, so that only texts unlike the target are left out.

    Returns all columns of the selected documents. Null and empty texts weigh 1. The noise depends
    on the id and the seed alone; rows of equal sum are drawn together. All columns stay.
    """
    names = documents.columns
    inner = documents.toDF(*[f"c{i}" for i in range(len(names))])  # input columns may have any name
    weights = importance_weights(documents, target_ids, id_column, text_column)
    scored = _scored(inner, weights, f"c{names.index(text_column)}").withColumn("draw", _draw(F.col(f"c{names.index(id_column)}"), seed))
    least = _least_drawn(saved(scored.select("log_weight", "draw")), size)
    return scored.where(F.col("draw") >= least).select(inner.columns).toDF(*names)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every row of `documents` against those labelled as good, and whether it is drawn."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    weights = importance_weights(documents, labels.where("quality = 1").select("doc_id"))
    scored = saved(_scored(documents.select("doc_id", "text"), weights, "text", keep=False).withColumn("draw", _draw(F.col("doc_id"), 0)))
    return scored.withColumn("selected", F.col("draw") >= _least_drawn(scored, None))


def _draw(key: Column, seed: int) -> Column:
    """Gumbel noise on top of the logarithm of the weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / float(1 << 53)
    return F.col("log_weight") - F.log(-F.log(uniform))


def _least_drawn(scored: DataFrame, size: int | None) -> float:
    """The `size`-th largest draw, found by counting ever narrower ranges."""
    if size is None:
        size = scored.where(F.col("log_weight") > -MARGIN).count()
    if size < 1:
        return float("inf")
    low, high, above = -float("inf"), float("inf"), 0
    while True:
        inside = scored.where((F.col("draw") >= low) & (F.col("draw") < high))
        first, last, n = inside.agg(F.min("draw"), F.max("draw"), F.count("*")).first()
        if above + n <= size or first == last:
            return first if n else low
        step = (last - first) / 1000
        if n <= 1000 or first + step == first:
            return sorted((r.draw for r in inside.select("draw").collect()), reverse=True)[size - above - 1]
        bins = dict(inside.groupBy(F.least(F.floor((F.col("draw") - first) / step), F.lit(999)).cast("int").alias("bin")).count().collect())
        for number in sorted(bins, reverse=True):
            if above + bins[number] >= size:
                break
            above += bins[number]
        # Borders are taken from the values themselves, so that rounding moves no row.
        at = inside.withColumn("bin", F.least(F.floor((F.col("draw") - first) / step), F.lit(999)).cast("int"))
        low = at.where(F.col("bin") == number).agg(F.min("draw")).first()[0]
        over = at.where(F.col("bin") > number).agg(F.min("draw")).first()[0]
        high = high if over is None else over


def _grams(part: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single tokens and pairs, and the row of each."""
    words = split_words(part.column(text), _KINDS)
    rows = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
    first, last = (words.data[x] for x in (words.starts, words.ends - 1))
    word = _KINDS[first] == 1
    capital = [(x >= 65) & (x <= 90) for x in (first, last)]
    shape = np.minimum(words.ends - words.starts, 15) // 4 * 8 + capital[0] * 4 + capital[1] * 2 + (first < 58)
    for back in (1, 2):  # the last word may be followed by a sign
        same = (words.hashes[back:] == words.hashes[:-back]) & (rows[back:] == rows[:-back]) & word[back:]
        shape[back:][same] = 100
    tokens, paired = np.where(word, shape.astype(np.uint64), words.hashes), rows[1:] == rows[:-1]
    pairs = mixed(tokens[:-1] * np.uint64(3) + tokens[1:])[paired]
    single, double = (x & np.uint64(BUCKETS - 1) for x in (mixed(tokens), pairs))
    return np.concatenate([single, double + np.uint64(BUCKETS)]).astype(np.int64), np.concatenate([rows, rows[1:][paired]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2 * BUCKETS), np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            grams, rows = _grams(part, "text")
            counts[0] += np.bincount(grams, minlength=2 * BUCKETS)
            counts[1] += np.bincount(grams[np.asarray(part.column("target"))[rows]], minlength=2 * BUCKETS)
    some = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), *(pa.array(c[some]) for c in counts)], ["gram", "raw", "target"])


def _scored(documents: DataFrame, weights: np.ndarray, text: str, keep: bool = True) -> DataFrame:
    """Add the logarithm of each document's weight; without `keep`, the text goes."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)
    fields = [f for f in documents.schema if keep or f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                grams, rows = _grams(part, text)
                total = np.bincount(rows, shared.value[grams], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in fields), pa.array(total)], [*(f.name for f in fields), "log_weight"])

    return documents.mapInArrow(run, StructType([*(StructField(f.name, f.dataType) for f in fields), StructField("log_weight", DoubleType())]))
