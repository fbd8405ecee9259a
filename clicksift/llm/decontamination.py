"""Find and remove passages of benchmark items in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clicksift.llm.suffix_automaton import SuffixAutomaton
from clicksift.llm.words import ALPHANUMERIC, slices, split_words

#: Consecutive words that give a test item away.
WINDOW_WORDS = 10
#: Largest share of words from test items with which a document is worth keeping without them.
MOST_COVERAGE = 0.8
#: Item words in one automaton, which takes about 300 bytes a word in every task. More items than
#: that are searched for in several passes over the texts.
BLOCK_WORDS = 500_000

_STATE = "n_words long, starts array<long>, ends array<long>, hits array<long>, items array<string>"


def contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  window: int = WINDOW_WORDS) -> DataFrame:
    """Report which words of each document lie in runs of `window` words taken from test items.

    Words are runs of ASCII letters and digits and of any character outside ASCII, with A-Z
    lower-cased. An item with fewer words counts as one run. A suffix automaton of all items tracks
    the longest matching run at each word, so a text is read once however many items there are.

    Returns the id, `n_words`, `n_hit` (words inside matching runs), `items` (sorted ids of the
    items met, as text) and `spans` (`start` and `end` byte offsets in the text's UTF-8 form). Null
    and empty texts have no words; items without words match nothing; an item without an id is
    reported as "null". Repeated rows are reported each.
    """
    found = _searched(documents.select(F.col(id_column), F.col(text_column).cast("string").alias("text")), "text", benchmark, window)
    return found.select(id_column, "n_words", F.aggregate("hits", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_hit"),
                        F.array_sort("items").alias("items"), F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end")).alias("spans"))


def remove_contamination(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = WINDOW_WORDS,
                         most_coverage: float = MOST_COVERAGE) -> DataFrame:
    """Cut the passages of test items out of the documents; drop those that hold little else.

    A document goes when more than `most_coverage` of its words lie in such passages. All columns
    stay as they are, but for the text of documents with a passage.
    """
    names = documents.columns
    inner = documents.toDF(*[f"c{i}" for i in range(len(names))])  # input columns may have any name
    at = f"c{names.index(text_column)}"
    found = _searched(inner, at, benchmark, window)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda a, b: a + b)
    raw = F.col(at).cast("binary")
    # What stays lies between the end of one span and the start of the next.
    kept = F.transform(F.sequence(F.lit(0), F.size("starts")), lambda i: F.substring(
        raw, (F.when(i > 0, F.get("ends", i - 1)).otherwise(0) + 1).cast("int"),
        (F.coalesce(F.get("starts", i), F.octet_length(at).cast("long")) - F.when(i > 0, F.get("ends", i - 1)).otherwise(0)).cast("int")).cast("string"))
    text = F.when(F.size("starts") > 0, F.array_join(kept, "")).otherwise(F.col(at))
    return (found.where(hit <= F.col("n_words") * most_coverage)
            .select(*[text if c == at else F.col(c) for c in inner.columns]).toDF(*names))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages per document of the `documents` table, with a digest of the items met."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Items with their word hashes, in blocks of bounded size."""
    block, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        words = split_words(pa.array([item[1]], pa.string()), ALPHANUMERIC).hashes
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item[0] or "null", words))
        size += len(words)
    yield block


def _searched(documents: DataFrame, text: str, benchmark: DataFrame, window: int) -> DataFrame:
    """Add the spans of words that windows of any item cover, and the items' ids."""
    context, found = documents.sparkSession.sparkContext, documents
    for block in _blocks(benchmark):
        automaton = SuffixAutomaton([(name, words.tolist()) for name, words in block], window)
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in block)]))
        schema = StructType([*(StructField(f.name, f.dataType) for f in documents.schema), *StructType.fromDDL(_STATE)])
        found = found.mapInArrow(_search(context.broadcast((automaton, known)), text), schema)
    return found


def _search(shared, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = shared.value
        for batch in batches:
            for part in slices(batch, text):
                yield _search_part(part, text, automaton, known)

    return run


def _search_part(part: pa.RecordBatch, text: str, automaton: SuffixAutomaton, known: np.ndarray) -> pa.RecordBatch:
    words = split_words(part.column(text), ALPHANUMERIC)
    before = part.column("starts").to_pylist() if "starts" in part.schema.names else None
    spans: dict[int, list[tuple[int, int]]] = {}
    names: dict[int, set[str]] = {}
    if before is not None:  # spans of an earlier pass, as word numbers of this slice
        ends, items = part.column("ends").to_pylist(), part.column("items").to_pylist()
        for row in np.flatnonzero([len(x) > 0 for x in before]).tolist():
            at = words.offsets[row]
            spans[row] = list(zip(np.searchsorted(words.starts, np.array(before[row]) + at).tolist(),
                                  np.searchsorted(words.ends, np.array(ends[row]) + at, "right").tolist()))
            names[row] = set(items[row])
    for start, end, row in _known_runs(words, known, automaton.least):
        found, items = automaton.matches(words.hashes[start:end].tolist())
        if found:
            spans.setdefault(row, []).extend((start + a, start + b) for a, b in found)
            names.setdefault(row, set()).update(items)
    columns: list[list] = [[], [], [], []]
    for row in range(part.num_rows):
        merged: list[list[int]] = []
        for a, b in sorted(spans.get(row, ())):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(b, merged[-1][1])
            else:
                merged.append([a, b])
        at = words.offsets[row]
        for column, values in zip(columns, ([int(words.starts[a] - at) for a, _ in merged], [int(words.ends[b - 1] - at) for _, b in merged],
                                            [b - a for a, b in merged], sorted(names.get(row, ())))):
            column.append(values)
    state = {"n_words": pa.array(np.diff(words.bounds))} | {
        name: pa.array(values, pa.list_(pa.string() if name == "items" else pa.int64()))
        for name, values in zip(("starts", "ends", "hits", "items"), columns)}
    held = [n for n in part.schema.names if n not in state]
    return pa.RecordBatch.from_arrays([*(part.column(n) for n in held), *state.values()], [*held, *state])


def _known_runs(words, known: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Runs of at least `least` words of one text that all occur in items, with the text's row."""
    if not len(known) or not len(words.hashes):
        return
    at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    inside = np.concatenate([[False], known[at] == words.hashes, [False]])
    first = np.zeros(len(words.hashes) + 1, bool)
    first[words.bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    long = ends - starts >= least
    rows = np.searchsorted(words.bounds, starts[long], "right") - 1
    yield from zip(starts[long].tolist(), ends[long].tolist(), rows.tolist())
