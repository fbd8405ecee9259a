"""Near-duplicate vectors by tiled comparison in the order of principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.llm.components import connected_components, saved

#: Least cosine of two linked vectors.
COSINE = 0.98
#: Vectors on one side of a tile.
TILE_VECTORS = 1024
#: Vectors from which the order of dimensions is taken. It changes the speed, never the result.
BASIS_VECTORS = 4096


def embedding_duplicates(vectors: DataFrame, cosine: float = COSINE, id_column: str = "vec_id",
                         vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link all vectors of equal label whose cosine is at least `cosine`.

    Vectors are turned to their principal components, so that the first few carry most of a dot
    product. Tiles of vectors are compared on these first; the norms of what is left bound the
    rest, and pairs that cannot reach the threshold are dropped. Unit vectors that reach it differ
    by at most `sqrt(2 - 2 * cosine)` in the first component, so only neighbouring cells of that
    width meet. Equal vectors are compared once and counted.

    Returns one row per input row: the id, `n_links` (other rows linked directly), `component_id`
    (least id reachable through links, itself included) and `kept` (whether that is its own id).
    Null labels, null or zero vectors and vectors with null, infinite or missing numbers link with
    nothing, nor do vectors of different lengths. Rows that repeat an id link as rows of their own.
    A row without an id can't be named by others and links with nothing.
    """
    if not 0 < cosine < 1:
        raise ValueError("the cosine must lie between 0 and 1")
    context = vectors.sparkSession.sparkContext
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    usable = rows.where("id is not null and label is not null and exists(vector, x -> x <> 0)").where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    basis = context.broadcast(_basis(usable, vectors.count()))
    classes = saved(usable.groupBy("label", "vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
                    .mapInArrow(_place(basis, (2 - 2 * cosine) ** 0.5 + 1e-9),
                                "label string, vector array<double>, least long, copies long, size int, cell long")
                    .withColumn("class", F.monotonically_increasing_id()))
    found = saved(_tiles(classes).repartition("tile").sortWithinPartitions("tile")
                  .mapInArrow(_compare(basis, cosine), "a long, b long, links long"))
    links = found.where("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("b is not null")).withColumnRenamed("node", "class")
    known = saved(classes.select("class", "label", "vector", "least", "copies").join(links, "class", "left").join(parts, "class", "left")
                  .withColumn("component", F.coalesce("component", "class")))
    named = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(named, "component").select("label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (rows.join(known, ["label", "vector"], "left")
            .select(F.col("id").alias(id_column), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False))))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the `embeddings` table."""
    return embedding_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def _basis(usable: DataFrame, rows: int) -> np.ndarray:
    """Principal components of a sample of unit vectors, the strongest first; columns are components."""
    share = min(1.0, 2 * BASIS_VECTORS / max(rows, 1))
    sample = [np.array(r.vector) for r in usable.select("vector").sample(share, seed=1).limit(BASIS_VECTORS).collect()]
    if not sample:
        return np.eye(1)
    sizes = [len(x) for x in sample]
    size = max(set(sizes), key=sizes.count)
    unit = _unit(np.array([x for x in sample if len(x) == size]))
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1].copy()


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares within range
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _turned(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    unit = _unit(vectors)
    return unit @ basis if unit.shape[1] == len(basis) else unit


def _place(basis, width: float):
    """Number the cell of each vector along the first component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = np.asarray(column.value_lengths()).astype(np.int32)
            values, offsets = np.asarray(column.flatten()), np.concatenate([[0], np.cumsum(sizes)])
            cells = np.zeros(len(sizes), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                held = values[offsets[rows][:, None] + np.arange(size)]
                cells[rows] = np.floor(_turned(held, basis.value)[:, 0] / width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), pa.array(cells)], [*batch.schema.names, "size", "cell"])

    return run


def _tiles(classes: DataFrame) -> DataFrame:
    """Send each vector to every tile that compares it: blocks of its own cell and of both neighbours."""
    cells = saved(classes.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("blocks")))
    at = ["label", "size", "cell"]
    above = cells.select("label", "size", (F.col("cell") - 1).alias("cell"), F.col("blocks").alias("above"))
    below = cells.select("label", "size", (F.col("cell") + 1).alias("cell"), F.col("blocks").alias("below"))
    rows = classes.join(cells.join(above, at, "left").join(below, at, "left"), at)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))

    def tile(cell: str, i, other: str, j, side):
        return F.struct(F.concat_ws("/", "size", F.expr(cell), i, F.expr(other), j, "label").alias("tile"), side.alias("side"))

    def each(blocks: str, make):
        return F.when(F.col(blocks) > 0, F.transform(F.sequence(F.lit(0), F.col(blocks) - 1), make)).otherwise(F.array())

    own = each("blocks", lambda j: tile("cell", F.least("block", j), "cell", F.greatest("block", j),
                                        F.when(F.col("block") == j, 2).when(F.col("block") < j, 0).otherwise(1)))
    next_cell = each("above", lambda j: tile("cell", F.col("block"), "cell + 1", j, F.lit(0)))
    last_cell = each("below", lambda j: tile("cell - 1", j, "cell", F.col("block"), F.lit(1)))
    return rows.select("class", "copies", "vector", F.inline(F.concat(own, next_cell, last_cell)))


def _compare(basis, cosine: float):
    """Find the links within each tile; rows arrive sorted by tile, so one tile is held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, []
        for batch in batches:
            keys = np.asarray(batch.column("tile").to_pylist(), object)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if keys[start] != tile:
                    yield from _tile_links(held, basis.value, cosine)
                    tile, held = keys[start], []
                held.append(batch.slice(start, end - start))
        yield from _tile_links(held, basis.value, cosine)

    return run


def _tile_links(held: list[pa.RecordBatch], basis: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    """For one tile: how many vectors each class links with, and links that join the connected parts."""
    if not held:
        return
    rows = pa.Table.from_batches(held)
    names, copies, side = (rows.column(c).to_numpy() for c in ("class", "copies", "side"))
    vectors = np.concatenate([np.asarray(b.column("vector").flatten()).reshape(b.num_rows, -1) for b in held])
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    linked = np.zeros((len(rows), len(rows)), bool)
    linked[np.ix_(left, right)] = reaching(vectors[left], vectors[right], basis, cosine)
    np.fill_diagonal(linked, False)
    linked |= linked.T
    links = linked @ copies
    label = np.arange(len(rows))
    while True:
        least = np.minimum(label, np.where(linked, label, len(rows)).min(axis=1))
        if (least == label).all():
            break
        label = least
    some, joined = np.flatnonzero(links), np.flatnonzero(label != np.arange(len(rows)))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([names[some], names[joined]])), pa.array([None] * len(some) + names[label[joined]].tolist(), pa.int64()),
         pa.array(links[some].tolist() + [None] * len(joined), pa.int64())], ["a", "b", "links"])


def reaching(a: np.ndarray, b: np.ndarray, basis: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs of rows have at least the given cosine.

    Dot products grow over leading components; once few pairs can still reach the threshold, only
    those are carried on.
    """
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), bool)
    x, y = _turned(a, basis), _turned(b, basis)
    slack, size, done = 1e-9, x.shape[1], 0
    total, open_pairs = np.zeros((len(a), len(b))), None
    for upto in sorted({max(1, size // 8), max(1, size // 4), max(1, size // 2), size}):
        span = slice(done, upto)
        rest = [np.sqrt((v[:, upto:] ** 2).sum(axis=1)) for v in (x, y)]
        if open_pairs is None:
            total += x[:, span] @ y[:, span].T
            alive = total + np.outer(*rest) >= cosine - slack
            if alive.mean() < 0.05:
                open_pairs = np.nonzero(alive)
                total = total[open_pairs]
        else:
            i, j = open_pairs
            total = total + np.einsum("ij,ij->i", x[i, span], y[j, span])
            alive = total + rest[0][i] * rest[1][j] >= cosine - slack
            open_pairs, total = (i[alive], j[alive]), total[alive]
        done = upto
    out = np.zeros((len(a), len(b)), bool)
    if open_pairs is None:
        open_pairs = np.nonzero(total >= cosine - slack)
        total = total[open_pairs]
    i, j = open_pairs
    close = np.flatnonzero(np.abs(total - cosine) <= slack)  # decided on the vectors as given
    for k in close:
        u, v = a[i[k]], b[j[k]]
        total[k] = (u @ v) / (np.sqrt(u @ u) * np.sqrt(v @ v))
    out[i, j] = total >= cosine
    return out
