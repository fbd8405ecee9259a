"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.llm.components import connected_components, saved
from clicksift.llm.minhash import super_minhash
from clicksift.llm.words import NOT_SPACE, distinct, mixed, shingles, slices, split_words

SHINGLE_WORDS = 5
#: Least share of common shingles, in percent.
SIMILARITY = 75
#: 32 bands of 4 values: two sets at the least similarity meet in some band but for 5 in a million.
BANDS, BAND_VALUES = 32, 4
#: Sets compared at once in one task; larger groups of candidates are compared tile by tile.
TILE_SETS = 256


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    similarity: int = SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group the documents that share most of their word shingles.

    Words are the runs between ASCII white space, with A-Z lower-cased; a document's set holds its
    distinct runs of `shingle_words` words, or its whole sequence if it has fewer. Two documents
    are linked when their sets have at least `similarity` percent of their union in common. Every
    candidate pair is confirmed on the full sets.

    Returns one row per input row: the id, `n_shingles`, `component_id` (the least id reachable
    through links, itself included) and `kept` (whether that is the row's own id). Null and empty
    texts have no shingles and link with nothing. Rows that repeat an id count as one document. A
    row without an id takes the component of its copies, if any, and is not kept.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = saved(texts.mapInArrow(_sketcher(shingle_words), "id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    classes = saved(sketches.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b")
                    .agg(F.min("id").alias("node"), F.first("bands").alias("bands")))
    links = _links(texts, classes, similarity, shingle_words)
    # Rows that repeat an id with another text tie their classes together.
    owned = (sketches.where("n_shingles > 0 and id is not null").join(classes.drop("bands"), ["set_a", "set_b"])
             .select("id", "node"))
    torn = owned.groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a <> last")
    components = connected_components(links.union(owned.join(torn, "id").select("a", F.col("node").alias("b"))))
    of_class = (classes.drop("bands").join(components, "node", "left")
                .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id")))
    return (sketches.drop("bands").join(of_class, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False))))


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates, with all its columns.

    Rows that repeat the id of a kept document stay with it, and so do documents without an id.
    """
    gone = near_duplicates(documents, id_column, text_column, similarity).where(F.col(id_column).isNotNull() & ~F.col("kept"))
    names = documents.columns
    inner = documents.toDF(*[f"c{i}" for i in range(len(names))])  # input columns may have any name
    key = F.col(f"c{names.index(id_column)}").cast("long")
    return inner.join(gone.select(F.col(id_column).alias("gone")).distinct(), key == F.col("gone"), "left_anti").toDF(*names)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the `documents` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _sketcher(size: int):
    """Reduce each text to its set's size, a 128-bit identity of the set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = mixed(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)).reshape(BANDS, BAND_VALUES)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = distinct(*shingles(split_words(part.column("text"), NOT_SPACE), size))
                signature = super_minhash(hashes, bounds, BANDS * BAND_VALUES).reshape(-1, BANDS, BAND_VALUES)
                bands = mixed((mixed(signature + turn)).sum(axis=2, dtype=np.uint64))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])
                        for x in (hashes, mixed(hashes))]
                a, b = ((x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in sums)
                at = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(bounds)), pa.array(a), pa.array(b),
                     pa.ListArray.from_arrays(at, pa.array(bands.reshape(-1).view(np.int64)))],
                    ["id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _links(texts: DataFrame, classes: DataFrame, similarity: int, size: int) -> DataFrame:
    """Links that connect the classes of equal sets; enough of them to reach whatever is linked."""
    keys = classes.select("node", F.explode("bands").alias("key"))
    groups = (keys.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("least"),
                                      F.expr("bit_xor(xxhash64(node))").alias("members"))
              .where("n > 1")
              # Close copies meet in many bands; the same members are compared once.
              .groupBy("n", "least", "members").agg(F.min("key").alias("key")))
    members = saved(keys.join(groups.select("key", "n"), "key"))
    sets = (texts.join(members.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
            .mapInArrow(_shingle_sets(size), "node long, shingles binary"))
    blocks = F.ceil(F.col("n") / TILE_SETS).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    tiles = members.select("node", "key", block.alias("block"),
                           F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    tiles = tiles.select("node", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("tile"))
    return (tiles.join(sets, "node").repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(_confirmer(similarity), "a long, b long"))


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = distinct(*shingles(split_words(part.column("text"), NOT_SPACE), size))
                sets = [hashes[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], ["node", "shingles"])

    return run


def _confirmer(similarity: int):
    """Compare the sets of each tile; rows arrive sorted by tile, so one tile is held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, nodes, sets = None, [], []
        found: list[tuple[int, int]] = []
        for batch in batches:
            for key, node, held in zip(batch.column("tile").to_pylist(), batch.column("node").to_pylist(), batch.column("shingles")):
                if key != tile:
                    found += _linked(nodes, sets, similarity)
                    tile, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(np.frombuffer(held.as_py(), np.uint64))
            if found:
                yield _pairs(found)
                found = []
        yield _pairs(_linked(nodes, sets, similarity))

    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _linked(nodes: list[int], sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Pair every node of a tile with the first one in its connected part."""
    if len(nodes) < 2:
        return []
    size = np.array([len(x) for x in sets])
    if len(nodes) == 2:
        common = size.sum() - len(np.unique(np.concatenate(sets)))
        return [(nodes[0], nodes[1])] if (100 + similarity) * common >= similarity * size.sum() else []
    owner = np.repeat(np.arange(len(sets)), size)
    joined = np.concatenate(sets)
    order = np.argsort(joined, kind="stable")
    joined, owner = joined[order], owner[order]
    new = np.concatenate([[True], joined[1:] != joined[:-1]])
    number = np.cumsum(new) - 1
    shared = np.bincount(number) > 1  # a shingle of one set is in no intersection
    column = (np.cumsum(shared) - 1)[number]
    owner, column = owner[shared[number]], column[shared[number]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 8192):
        here = slice(*np.searchsorted(column, [start, start + 8192]))
        has = np.zeros((len(sets), 8192), np.float32)
        has[owner[here], column[here] - start] = 1
        common += has @ has.T
    linked = (100 + similarity) * common.astype(np.int64) >= similarity * (size[:, None] + size)
    label = np.arange(len(sets))
    while True:
        least = np.minimum(label, np.where(linked, label, len(sets)).min(axis=1))
        if (least == label).all():
            return [(nodes[i], nodes[j]) for i, j in enumerate(label) if i != j]
        label = least
