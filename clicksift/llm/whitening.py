"""Whitening of vectors with distributed block matrices."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksift.llm.components import saved

#: Leading components returned.
COMPONENTS = 4
#: Entries are rounded down to whole numbers of this fraction, so that sums over all rows are exact.
STEPS = 256
#: Numbers in a block of rows.
BLOCK_NUMBERS = 65_536
#: Blocks of rows that one task multiplies.
TASK_BLOCKS = 16
#: Components with less than this share of the variance are rounding errors and can't be whitened.
LEAST_SHARE = 1e-12

_RESULT = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}


def whiten(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project vectors on their principal components and scale each component to unit variance.

    Entries become whole numbers, `floor(steps * entry)`. Mean and covariance are taken over all
    different vectors, once each. Their centred rows form a matrix of distributed blocks, which is
    multiplied by its own transpose; the small covariance matrix is decomposed on Spark's driver,
    and one more block multiplication projects every row.

    Returns for each vector and component: the id, `component` (from 1, by falling variance), `n`
    (different vectors), `deviation` (`n**2` times the squared distance from the mean, exact),
    `whitened`, `explained` (the component's share of the variance) and `identity_error` (how far
    the covariance of the whitened vectors is from the identity, at most). Vectors that are null,
    empty or hold null or non-finite entries are left out, and so are vectors of another length
    than most (the longer ones where two lengths are as frequent). `whitened` is null for
    components without variance. Rows that repeat an id are returned like others.
    """
    context = vectors.sparkSession.sparkContext
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(finite & (F.size(vector_column) > 0))
    lengths = sound.groupBy(F.size(vector_column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return sound.select(id_column, *[F.lit(None).cast(kind).alias(name) for name, kind in _RESULT.items()])
    length = lengths["length"]
    entries = F.transform(vector_column, lambda x: F.floor(x.cast("double") * steps).cast("long"))
    rows = _placed(sound.where(F.size(vector_column) == length).select(F.col(id_column).alias("id"), entries.alias("x")))
    different = _placed(rows.select("x").distinct())
    n = different.count()
    sums = [r["sum"] for r in different.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).orderBy("at").collect()]

    fitted = _blocks(different, n, sums).persist(StorageLevel.MEMORY_AND_DISK)
    covariance = _scatter(fitted) / n
    variance, direction = np.linalg.eigh(covariance)
    variance, direction = variance[::-1][:components], direction[:, ::-1][:, :components]
    share = variance / (np.trace(covariance) or 1.0)
    varies = share > LEAST_SHARE
    scaled = np.where(varies, direction / np.sqrt(np.where(varies, variance, 1.0)), 0.0)
    weights = BlockMatrix(context.parallelize([((0, 0), Matrices.dense(*scaled.shape, scaled.ravel("F")))], 1), length, len(variance))
    error = float(np.abs(_scatter(_times(fitted, weights)) / n - np.diag(varies)).max())

    projected = _times(_blocks(rows, n, sums), weights).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).select("index", vector_to_array("vector").alias("projected"))
    deviation = F.aggregate(_from_mean("x", n, sums), F.lit(0).cast("long"), lambda total, x: total + x * x)
    found = saved(rows.select("index", "id", deviation.alias("deviation")).join(projected, "index"))
    fitted.blocks.unpersist()
    explained = F.lit(np.maximum(share, 0.0).tolist())
    return (found.select("id", "deviation", F.posexplode("projected").alias("at", "value"))
            .select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.when(F.get(F.lit(varies.tolist()), F.col("at")), F.col("value")).alias("whitened"),
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
            .withColumnRenamed("id", id_column))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading whitened components of the `embeddings` table."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def _placed(rows: DataFrame) -> DataFrame:
    """Save rows and number them from 0 without gaps, by their place in the saved partitions."""
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()))  # the partition, then 33 bits for the place in it
    partition = F.shiftright("place", 33)
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(partition.alias("partition")).count().select("partition", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    return (rows.withColumn("partition", partition).join(F.broadcast(offsets), "partition")
            .withColumn("index", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).drop("partition", "place", "before"))


def _from_mean(column: str, n: int, sums: list[int]) -> Column:
    """`n` times the distance of each entry from its mean, exact."""
    return F.transform(column, lambda x, i: x * F.lit(n).cast("long") - F.get(F.lit(sums).cast("array<long>"), i))


def _blocks(rows: DataFrame, n: int, sums: list[int]) -> BlockMatrix:
    """Centred rows as a matrix of blocks, each as wide as the matrix."""
    centred = rows.select("index", array_to_vector(F.transform(_from_mean("x", n, sums), lambda x: x / F.lit(float(n)))).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"))
    return matrix.toBlockMatrix(max(1, BLOCK_NUMBERS // len(sums)), len(sums))


def _times(left: BlockMatrix, right: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """Multiply block matrices; the inner dimension is dealt to `splits` tasks, whose results are added up."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself."""
    return _times(rows.transpose(), rows, -(-rows.numRowBlocks // TASK_BLOCKS)).toLocalMatrix().toArray()
