"""Count the tokens of documents in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens that a task reads at once.
BLOCK_TOKENS = 4_000_000

_FOUND = "file string, block long, start long, end long, key long"


def token_counts(spark: SparkSession, folder: str, end_token: int, dtype: str = "uint16", key_tokens: int = 0, key_base: int = 0,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """List the documents of all token files in a folder with their number of tokens.

    A file is one run of token numbers of type `dtype`; each document ends with `end_token`. Files
    are searched block by block, whatever their size. A document that runs over the end of its
    block is completed from the first end found in the blocks behind it. Documents may open with
    `key_tokens` numbers that spell an id to the base `key_base`, the lowest digit first.

    Returns `file`, `start` (position of the first token, without the key), `n_tokens` and `key`
    (null without key tokens). Tokens behind the last end of a file form a document too; an empty
    document has 0 tokens; empty files have no documents.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", (F.col("length") / width).cast("long").alias("tokens"))
    blocks = (files.where("tokens > 0").select(F.col("path").alias("file"), "tokens", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))
              .repartition("file", "block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, tokens, block in zip(*(column.to_pylist() for column in batch.columns)):
                yield _search_block(file, tokens, block, block_tokens, end_token, np.dtype(dtype), key_tokens, key_base)

    found = blocks.mapInArrow(search, _FOUND)
    # Every block gives one row without a start: the first end in it, or none.
    behind = Window.partitionBy("file").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    stitched = found.where("start is null").select("file", "block", F.min("end").over(behind).alias("next_end"))
    return (found.where("start is not null").join(stitched, ["file", "block"]).join(files.select(F.col("path").alias("file"), "tokens"), "file")
            .select("file", (F.col("start") + key_tokens).alias("start"),
                    (F.coalesce("end", "next_end", "tokens") - F.col("start") - key_tokens).alias("n_tokens"), "key"))


def _search_block(file: str, tokens: int, block: int, size: int, end_token: int, dtype: np.dtype, key_tokens: int, key_base: int) -> pa.RecordBatch:
    """Documents that start in a block, with their end if it lies there too, and the block's first end."""
    first = block * size
    last = min(tokens, first + size)
    system, path = fs.FileSystem.from_uri(file.replace("s3a://", "s3://")) if "://" in file else (fs.LocalFileSystem(), unquote(file.removeprefix("file:")))
    with system.open_input_file(path) as source:
        # The token before the block tells whether a document starts with it; a key may run over its end.
        begin = max(0, first - 1)
        data = np.frombuffer(source.read_at((min(tokens, last + key_tokens) - begin) * dtype.itemsize, begin * dtype.itemsize), dtype)
    ends = np.flatnonzero(data[: last - begin] == end_token) + begin
    starts = ends[ends + 1 < last] + 1
    if block == 0:
        starts = np.concatenate([[0], starts])
    ends = ends[ends >= first]
    at = np.searchsorted(ends, starts)
    closed = at < len(ends)
    keys = None
    if key_tokens:
        place = np.minimum(starts[:, None] - begin + np.arange(key_tokens), len(data) - 1)
        keys = (data[place].astype(np.int64) * key_base ** np.arange(key_tokens)).sum(axis=1)
    n = len(starts) + 1
    end = np.where(closed, ends[np.minimum(at, len(ends) - 1)] if len(ends) else 0, 0)
    return pa.RecordBatch.from_arrays([
        pa.array([file] * n), pa.array([block] * n, pa.int64()), pa.array([*starts.tolist(), None], pa.int64()),
        pa.array([*(e if c else None for e, c in zip(end.tolist(), closed.tolist())), int(ends[0]) if len(ends) else None], pa.int64()),
        pa.array([*(keys.tolist() if key_tokens else [None] * len(starts)), None], pa.int64())], ["file", "block", "start", "end", "key"])
