"""Pack documents into training sequences of fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.llm.near_duplicates import near_duplicates

#: Length of a sequence; by default in UTF-8 bytes, the tokens of a byte-level model.
CAPACITY = 8192
#: Documents packed together by one task. More of them fill sequences a little better.
SHARD_DOCUMENTS = 8000

_PLACED = "id long, piece int, start long, length long, sequence_id long, position long"


def pack(documents: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id", length: Column | None = None,
         source: Column | None = None, cluster: Column | None = None) -> DataFrame:
    """Assign every document to sequences of at most `capacity` units, best fit first.

    A document above the capacity is cut into full pieces, which fill sequences of their own, and a
    rest. Documents and rests are placed from the longest to the shortest, each into the fullest
    open sequence with room for it that holds no document of the same source or duplicate cluster;
    a new sequence opens only if there is none. `length` defaults to the UTF-8 bytes of `text`,
    `source` to the column of that name and `cluster` to equal texts.

    Returns one row per piece: the id, `piece`, its `start` and `length` in the document, its
    `sequence_id` and its `position` there. A document of null or zero length has one row without a
    sequence. A null source or cluster conflicts with nothing. Repeated rows are packed each, into
    different sequences.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    length = F.octet_length(F.col("text").cast("string")) if length is None else length
    source = F.col("source") if source is None else source
    cluster = F.md5(F.col("text").cast("binary")) if cluster is None else cluster
    rows = documents.select(F.col(id_column).cast("long").alias("id"), length.cast("long").alias("length"),
                            source.cast("string").alias("source"), cluster.cast("string").alias("cluster"))
    shards = -(-documents.count() // SHARD_DOCUMENTS)
    return (rows.repartition(max(1, shards)).sortWithinPartitions(F.desc(F.col("length") % capacity), "id")
            .mapInArrow(_packer(capacity), _PLACED).withColumnRenamed("id", id_column))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences made of the whole `documents` table; near-duplicates never share one."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.col("text").cast("string")
    rows = documents.select("doc_id", "source", F.octet_length(text).alias("length"), F.md5(text.cast("binary")).alias("copy"))
    groups = near_duplicates(documents).select(F.col("doc_id").alias("member"), "component_id")
    # By text, so that copies without an id or without words stay apart too.
    of_text = (rows.join(groups, F.col("doc_id").cast("long") == F.col("member"))
               .groupBy("copy").agg(F.min("component_id").cast("string").alias("component_id")))
    return pack(rows.join(of_text, "copy", "left"), length=F.col("length"), cluster=F.coalesce("component_id", "copy"))


class Bins:
    """Open sequences in order of their free room, each with a bitmap of what it must not meet again."""

    def __init__(self) -> None:
        self.by_room: list[tuple[int, int]] = []
        self.held: list[int] = []

    def place(self, size: int, marks: int, capacity: int) -> tuple[int, int]:
        """Put something into the tightest compatible sequence; returns the sequence and the room it had."""
        at = bisect_left(self.by_room, (size, -1))
        while at < len(self.by_room) and self.held[self.by_room[at][1]] & marks:
            at += 1
        if at < len(self.by_room):
            room, number = self.by_room.pop(at)
            self.held[number] |= marks
        else:
            room, number = capacity, len(self.held)
            self.held.append(marks)
        if room > size:
            insort(self.by_room, (room - size, number))
        return number, room


def _packer(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(4)))]
        bits: dict[tuple[int, str], int] = {}
        for kind in (2, 3):  # a value that occurs once needs no bit
            for value, n in Counter(row[kind] for row in rows if row[kind] is not None).items():
                if n > 1:
                    bits[kind, value] = 1 << len(bits)
        first = TaskContext.get().partitionId() << 32
        bins, placed = Bins(), []
        for key, length, source, cluster in rows:
            full, rest = divmod(length or 0, capacity)
            for piece in range(full):
                placed.append((key, piece, piece * capacity, capacity, first + len(bins.held), 0))
                bins.held.append(0)
            if rest:
                number, room = bins.place(rest, bits.get((2, source), 0) | bits.get((3, cluster), 0), capacity)
                placed.append((key, full, full * capacity, rest, first + number, capacity - room))
            elif not full:
                placed.append((key, 0, 0, 0, None, None))
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
        names = ["id", "piece", "start", "length", "sequence_id", "position"]
        for start in range(0, len(placed), 10_000):
            columns = zip(*placed[start : start + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run
