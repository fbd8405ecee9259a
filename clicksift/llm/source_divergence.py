"""How far the wording of text sources differs, and which words set each of them apart."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksift.llm.components import saved
from clicksift.llm.words import byte_set, slices, split_words

#: Terms found in fewer documents of a language are left out.
LEAST_DOCUMENTS = 10
#: Most telling terms listed for each source.
TOP_TERMS = 10
#: Terms that a task compares at once for a pair of sources.
BLOCK_TERMS = 100_000
#: Sources that each source meets in one task.
SLOT_SOURCES = 64
#: Shares of terms are whole numbers of this fraction, so that sums do not depend on their order.
SCALE_STEPS, SCALE_STEP = 3, 1000

_TERM_BYTES = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, lang_column: str = "lang",
                      source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Compare the word use of every two sources of a language.

    Terms are runs of letters and signs outside ASCII, with A-Z in lower case. A source's share of
    a term is `1 + floor(10**9 * (n + 2) / (N + 2 * V))`: the term occurs `n` times there, all `V`
    terms of the language together `N` times. Two shares `p` and `q` lie
    `floor((p - q)**2 / (p + q))` apart.

    The sources of each pair meet block by block with sorted arrays of term numbers and counts.
    Shared terms are found by searching the longer array for those of the shorter one; terms of one
    side only, and those of neither, are priced with the share of an absent term.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank` (from 1, the highest value first,
    then by item). Part `pair` has a row for each other source of the language, with the distance
    summed over all terms; part `term` has the `top_terms` terms that the source uses more than its
    language does. Nulls count as empty text. Sources without terms are compared like others;
    an empty table gives no rows.
    """
    texts = documents.select(*[F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
                               for name, column in (("lang", lang_column), ("source", source_column), ("text", text_column))])
    counts = saved(texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
                   .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    terms = _numbered(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                      .where(F.col("documents") >= least_documents).drop("documents"))
    used = saved(counts.select("lang", "source", "term", "n").join(terms, ["lang", "term"]))
    totals = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"), F.max("blocks").alias("blocks"))
    groups = saved(texts.select("lang", "source").distinct()
                   .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                   .join(totals, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]).na.fill(1, ["blocks"]))
    share, usual = _share("n", "total"), _share("lang_n", "lang_total")
    telling = (used.drop("blocks").join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), share.alias("p"), usual.alias("q"))
               .where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    apart = _distances(used, groups)
    both = apart.union(apart.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    pairs = both.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(telling.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of the `documents` table."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))


def statement() -> str:
    """SQL that returns the same rows as `document_source_divergence`."""
    return resources.files(__package__).joinpath("source_divergence.sql").read_text()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each source's terms, and the documents that hold them, within runs of documents."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = split_words(part.column("text"), _TERM_BYTES)
            if not len(words.hashes):
                continue
            lang, source = (part.column(name).dictionary_encode() for name in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.uint64) * np.uint64(len(source.dictionary)) + source.indices.to_numpy().astype(np.uint64)
            row = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
            order = np.lexsort((words.hashes, group[row]))  # stable, so rows stay in order
            key, place = words.hashes[order], row[order]
            new = np.ones(len(order), bool)
            new[1:] = (key[1:] != key[:-1]) | (group[place[1:]] != group[place[:-1]])
            document = new.copy()
            document[1:] |= place[1:] != place[:-1]
            first = np.flatnonzero(new)
            owner = pa.array(place[first])
            yield pa.RecordBatch.from_arrays([
                part.column("lang").take(owner), part.column("source").take(owner), _texts(words.data, words.starts[order[first]], words.ends[order[first]]),
                pa.array(np.diff(np.append(first, len(order)))), pa.array(np.add.reduceat(document.astype(np.int64), first))],
                ["lang", "source", "term", "n", "documents"])


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Pieces of UTF-8 text with A-Z in lower case."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    held = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    held = np.where((held >= 65) & (held <= 90), held + 32, held).astype(np.uint8)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(held))


def _numbered(terms: DataFrame) -> DataFrame:
    """Deal the terms of each language to blocks of bounded size and number them within their block."""
    terms = saved(terms)
    blocks = terms.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_TERMS).cast("int").alias("blocks"))
    placed = terms.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int")).repartition("lang", "block")
    return saved(placed.withColumn("number", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term"))))


def _share(n: str, total: str) -> Column:
    """The share of a term in whole numbers, by long division, so that no product leaves 64 bits."""
    whole, rest, by = F.lit(0).cast("long"), F.col(n) + 2, F.col(total) + 2 * F.col("terms")
    for _ in range(SCALE_STEPS):
        rest = rest * SCALE_STEP
        whole, rest = whole * SCALE_STEP + F.call_function("div", rest, by), rest % by
    return whole + 1


def _shares(n: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The same for arrays of counts."""
    whole, rest, by = np.zeros(len(n), np.int64), n + 2, total + 2 * terms
    for _ in range(SCALE_STEPS):
        rest = rest * SCALE_STEP
        whole, rest = whole * SCALE_STEP + rest // by, rest % by
    return whole + 1


def _distances(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum the distance of every two sources of a language over all its terms; one row a pair."""
    arrays = (used.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("number", "n"))).alias("held"))
              .select("lang", "source", "block", "held.number", "held.n"))
    sizes = used.select("lang", "block", "number").groupBy("lang", "block").agg(F.max("number").alias("size"))
    slots = groups.groupBy("lang").agg(F.ceil(F.count("*") / SLOT_SOURCES).cast("int").alias("slots"))
    sides = saved(groups.join(slots, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                  .join(sizes, ["lang", "block"], "left").join(arrays, ["lang", "source", "block"], "left")
                  .select("lang", "source", "block", "slots", "total", "terms", F.coalesce("size", F.lit(0)).alias("size"), "number", "n"))
    left = sides.withColumn("slot", F.pmod(F.xxhash64("source"), "slots").cast("int"))
    right = (sides.withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
             .select("lang", "block", "slot", F.col("source").alias("other"), F.col("total").alias("other_total"),
                     F.col("number").alias("other_number"), F.col("n").alias("other_n")))
    met = left.join(right, ["lang", "block", "slot"]).where("source < other").drop("block", "slots", "slot")
    return (met.mapInArrow(_price, "lang string, source string, other string, value long")
            .groupBy("lang", "source", "other").agg(F.sum("value").alias("value")))


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one = {name: batch.column(name).to_pylist() for name in ("total", "other_total", "terms", "size")}
        values = [_distance(*(_held(batch.column(name), i) for name in ("number", "n", "other_number", "other_n")), *(one[name][i] for name in one))
                  for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("lang", "source", "other")), pa.array(values, pa.int64())],
                                         ["lang", "source", "other", "value"])


def _held(column: pa.Array, i: int) -> np.ndarray:
    values = column[i].values
    return np.zeros(0, np.int64) if values is None else values.to_numpy().astype(np.int64)


def _distance(a: np.ndarray, n: np.ndarray, b: np.ndarray, m: np.ndarray, total: int, other_total: int, terms: int, size: int) -> int:
    """Distance of two sources over a block of `size` terms; `a` and `b` are the sorted terms that occur."""
    if not size:
        return 0
    if len(a) > len(b):
        a, n, b, m, total, other_total = b, m, a, n, other_total, total
    absent_p, absent_q = (_shares(np.zeros(1, np.int64), t, terms) for t in (total, other_total))
    p, q = _shares(n, total, terms), _shares(m, other_total, terms)
    # Each search goes on from where the one before it ended.
    at = np.minimum(np.searchsorted(b, a), max(len(b) - 1, 0))
    shared = b[at] == a if len(b) else np.zeros(len(a), bool)
    alone = np.ones(len(b), bool)
    alone[at[shared]] = False
    apart = lambda x, y: int(((x - y) ** 2 // (x + y)).sum())
    neither = size - len(a) - int(alone.sum())
    return (apart(p[shared], q[at[shared]]) + apart(p[~shared], absent_q) + apart(absent_p, q[alone]) + neither * apart(absent_p, absent_q))
