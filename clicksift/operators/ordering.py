"""Numbering rows 0 to n-1 without moving every row into one task.

A window with no partition puts the whole table in one task. Instead rows
are spread over buckets; each bucket is numbered by its own window, and a
bucket's offset is the number of rows in the buckets before it. The offset
table has one row per bucket, a bound fixed in advance, so broadcasting it
is safe whatever the data size.

``hash_row_index`` uses hash buckets: the numbering follows a fixed,
repeatable order that does not depend on how the input is split into files
or partitions. ``sorted_row_index`` numbers rows in a requested sort order
with range partitioning; it checkpoints the sorted rows so that a lost
executor cannot renumber part of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksift.session import checkpoint_root

# Number of hash buckets (a power of two); the offset table never holds more rows than
# this (about 1 MB to broadcast), and at 10^11 rows a bucket still holds only ~1.5 million.
HASH_BUCKETS = 65536


def _offsets(counts: DataFrame, bucket: str) -> DataFrame:
    # At most one row per bucket, so this window runs on a bounded table.
    w = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(bucket, F.coalesce(F.sum("count").over(w), F.lit(0)).alias("_offset"))


def hash_row_index(df: DataFrame, key_cols: list[str], index_col: str = "row_index",
                   hash_cols: list[str] | None = None, seed: int = 42,
                   buckets: int = HASH_BUCKETS) -> DataFrame:
    """Add ``index_col`` numbering the rows 0 to n-1 in a fixed hash order.

    ``key_cols`` must identify rows uniquely (they break ties). The order is
    by hash bucket, then hash, then the key columns, so it is the same for the
    same rows whatever their partitioning.
    """
    if buckets & (buckets - 1):
        raise ValueError("buckets must be a power of two")
    hash_cols = hash_cols or key_cols
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in hash_cols])
    # A bit mask keeps the bucket non-nullable, so no null filter is inferred on
    # one side of the offset join only, and both sides share one input shuffle.
    tagged = df.withColumns({"_h": h, "_bucket": h.bitwiseAND(F.lit(buckets - 1))})
    w = Window.partitionBy("_bucket").orderBy("_h", *key_cols)
    numbered = tagged.withColumn("_rn", F.row_number().over(w))
    # Counting from the numbered rows lets both branches share one shuffle of the input.
    counts = numbered.groupBy("_bucket").agg(F.max("_rn").alias("count"))
    offsets = _offsets(counts, "_bucket")
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(index_col, (F.col("_offset") + F.col("_rn") - 1).cast("bigint"))
        .drop("_h", "_bucket", "_rn", "_offset")
    )


def sorted_row_index(df: DataFrame, order_cols: list[str], index_col: str = "row_index",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``index_col`` numbering rows 0 to n-1 ascending by ``order_cols``.

    ``order_cols`` must identify rows uniquely. Rows are range-partitioned and
    sorted within partitions; the sorted rows are checkpointed to the shared
    checkpoint folder, then each partition's offset is added to the row's
    position in it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumns({
        "_part": F.spark_partition_id(),
        # The id's upper bits hold the partition, the lower 33 the position in it.
        "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)),
    }).checkpoint(eager=True)
    offsets = _offsets(tagged.groupBy("_part").count(), "_part")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def balanced_folds(rows: DataFrame, hash_cols: list[str], n_folds: int = 5, seed: int = 42,
                   fold_col: str = "fold") -> DataFrame:
    """Assign each row to one of ``n_folds`` folds of about equal size.

    Rows go to hash buckets by ``hash_cols`` and whole buckets to folds, by the number of rows in
    the buckets before them: folds are shuffled, independent of row order and partitioning, and
    rows with equal ``hash_cols`` share a fold. Only the small table of buckets is sorted.
    """
    bucket = F.xxhash64(F.lit(seed), *[F.col(c) for c in hash_cols]).bitwiseAND(F.lit(HASH_BUCKETS - 1))
    tagged = rows.withColumn("_bucket", bucket)
    offsets = _offsets(tagged.groupBy("_bucket").count(), "_bucket")
    folds = offsets.select("_bucket", F.pmod("_offset", F.lit(n_folds)).cast("int").alias(fold_col))
    return tagged.join(F.broadcast(folds), "_bucket").drop("_bucket")
