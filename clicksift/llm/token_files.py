"""Tokenised documents as flat binary files that know where each document ends."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksift.llm.elias_fano import EliasFano
from clicksift.llm.words import byte_set, slices, utf8
from clicksift.session import scratch_path

#: A file is closed once it holds so many tokens or documents.
FILE_TOKENS, FILE_DOCUMENTS = 4_000_000, 100_000
#: Bytes of text encoded at once; the more, the fewer words are encoded again.
TEXT_BYTES = 8_000_000
#: Pieces of text that the tokenizer gets in one run.
RUN_PIECES = 100

_HEADER = "part int, first long, tokens long, documents long, nameless long, least long, width int"


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_token: int, id_column: str = "doc_id",
                      text_column: str = "text", file_tokens: int = FILE_TOKENS) -> None:
    """Write all texts as token numbers to a new folder, in ascending order of their ids.

    `tokenizer_file` is read by the tokenizers library. Each document ends with `end_token`, which
    may occur in texts too. A file holds one line of JSON, the Elias-Fano encoded ids and ends of
    its documents, and their tokens one after another, in 2 bytes each if the vocabulary allows,
    else in 4. The files in the order of their names are one long run of tokens.

    Null texts count as empty. Documents without an id come first; rows with the same id follow
    each other, ordered by a hash of their text. An empty table gives no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer = documents.sparkSession.sparkContext.broadcast(source.read())
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    order = ["id", F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_encode(tokenizer, end_token, file_tokens), "value binary")
     .select(F.col("value").cast("string")).write.option("maxRecordsPerFile", 1).text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents of a folder of token files.

    Returns `doc_id` (null where the document has none), `start` (tokens of all documents before
    it), `n_tokens` (with the end token) and `tokens` (little-endian 32-bit numbers).
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 1").select("content")
    header = F.from_json(F.substring_index(F.substring("content", 1, 1000).cast("string"), "\n", 1), _HEADER)
    parts = files.select(header.alias("h")).groupBy(F.col("h.part").alias("part")).agg(F.max(F.col("h.first") + F.col("h.tokens")).alias("tokens"))
    # One row for each task that wrote, whatever the number of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return (files.mapInArrow(_decode, "part int, doc_id long, start long, n_tokens long, tokens binary").join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "tokens"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, end_token: int = 0) -> DataFrame:
    """Write the `documents` table as token files and list what they hold, with a checksum of each document's tokens.

    The vocabulary is `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names, unless given.
    """
    folder = scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_file, end_token)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


_SPACE = byte_set((0x0A, 0x0A), (0x20, 0x20))
_SIGN = byte_set((0x21, 0x7E))
_LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A))
_MARK = _SIGN & ~_LETTER


class _Encoder:
    """Turns columns of text into token numbers, each different piece of text once.

    Vocabularies of bytes that split texts into words first never join what lies on both sides of a
XX    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark fills the cores
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        set_up = json.loads(tokenizer)
        words = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        self.cuts = (not any(set_up.get(key) for key in ("normalizer", "truncation", "padding", "post_processor"))
                     and words.items() <= (set_up.get("pre_tokenizer") or {}).items()
                     and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or not t["content"].isascii() or t["content"].split() != [t["content"]]
                                 for t in set_up["added_tokens"]))
        self.added = b"|".join(re.escape(t["content"].encode()) for t in set_up["added_tokens"])
        if self.cuts:  # such a vocabulary writes each byte as one letter
            vocabulary = self.tokenizer.get_vocab()
            self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self.bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, and the number of tokens of each text."""
        data, offsets = utf8(column)
        starts = np.zeros(len(data) + 1, bool)
        if self.cuts and len(data):
            starts[1:-1] = (_ends_word(data)[:-1] & _SPACE[data[1:]]) | (_LETTER[data[:-1]] & _MARK[data[1:]])
            for found in re.finditer(self.added, data.tobytes()) if self.added else ():
                starts[found.start() + 1 : found.end()] = False
        starts[offsets] = True
        starts[-1] = False
        at = np.flatnonzero(starts)
        pieces = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data)).dictionary_encode()
        tokens, sizes = self._tokens(pieces.dictionary)
        which = pieces.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        found = tokens[np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])]
        return found, np.diff(ends[np.searchsorted(at, offsets)])

    def _tokens(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of different pieces of text, and the number of tokens of each."""
        data, offsets = utf8(pieces)
        if not self.cuts or not len(data):
            return self._encoded(pieces)
        # Pieces from white space to a sign keep their tokens when they stand side by side. They are
        # encoded in runs, and the number of bytes behind each token tells where a piece ends.
        joins = _SPACE[data[offsets[:-1]]] & _ends_word(data)[offsets[1:] - 1]
        runs, alone = pieces.filter(pa.array(joins)), pieces.filter(pa.array(~joins))
        held, ends = utf8(runs)
        cuts = np.append(np.arange(0, len(runs), RUN_PIECES), len(runs))
        together, _ = self._encoded(pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(ends[cuts]), pa.py_buffer(held)))
        upto = np.searchsorted(np.cumsum(self.bytes[together]), ends, "left") + 1
        upto[0] = 0
        apart, apart_sizes = self._encoded(alone)
        sizes = np.empty(len(pieces), np.int64)
        sizes[joins], sizes[~joins] = np.diff(upto), apart_sizes
        tokens, joined = np.empty(int(sizes.sum()), np.uint32), np.repeat(joins, sizes)
        tokens[joined], tokens[~joined] = together, apart
        return tokens, sizes

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


def _ends_word(data: np.ndarray) -> np.ndarray:
    """Whether a byte ends a character that is surely no white space: visible ASCII, and À to ÿ."""
    found = _SIGN[data]
    found[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    return found


def _encode(tokenizer, end_token: int, file_tokens: int):
    """Turn sorted documents into whole files, one binary value each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first, held, documents = _Encoder(tokenizer.value), TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for rows in slices(batch, "text", TEXT_BYTES):
                tokens, sizes = encoder(rows.column("text"))
                held.append((rows.column("id"), np.insert(tokens, np.cumsum(sizes), end_token), sizes + 1))
                documents += rows.num_rows
                if documents >= FILE_DOCUMENTS or sum(len(t) for _, t, _ in held) >= file_tokens:
                    size, value = _file(held, part, first, encoder.width)
                    yield value
                    first, held, documents = first + size, [], 0
        if held:
            yield _file(held, part, first, encoder.width)[1]

    return run


def _file(held: list[tuple[pa.Array, np.ndarray, np.ndarray]], part: int, first: int, width: int) -> tuple[int, pa.RecordBatch]:
    ids = pa.chunked_array([ids for ids, _, _ in held])
    named = ids.drop_null().to_numpy()
    least = int(named[0]) if len(named) else 0
    tokens = np.concatenate([tokens for _, tokens, _ in held])
    header = {"part": part, "first": first, "tokens": len(tokens), "documents": len(ids), "nameless": ids.null_count, "least": least, "width": width}
    above = named.astype(np.uint64) - np.array(least).astype(np.uint64)  # wraps around to the distance
    ends = EliasFano.encode(np.cumsum(np.concatenate([sizes for _, _, sizes in held])))
    content = b"".join([json.dumps(header).encode(), b"\n", EliasFano.encode(above).tobytes(), ends.tobytes(), tokens.astype(f"<u{width}").tobytes()])
    return len(tokens), pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["value"])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            data = memoryview(content.as_buffer())
            line = bytes(data[:1000]).index(b"\n")
            header = json.loads(bytes(data[:line]))
            above, data = EliasFano.read(data[line + 1 :])
            ends, data = EliasFano.read(data)
            n = header["documents"]
            least = np.array(header["least"]).astype(np.uint64)
            ids = (above.select(np.arange(above.size)) + least).astype(np.int64)
            cuts = np.concatenate([[0], ends.select(np.arange(n)).astype(np.int64)])
            tokens = np.frombuffer(data[: header["tokens"] * header["width"]], f"<u{header['width']}").astype("<u4")
            rows = pa.RecordBatch.from_arrays([
                pa.array(np.full(n, header["part"], np.int32)), pa.concat_arrays([pa.nulls(header["nameless"], pa.int64()), pa.array(ids)]),
                pa.array(cuts[:-1] + header["first"]), pa.array(np.diff(cuts)),
                pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(tokens)])],
                ["part", "doc_id", "start", "n_tokens", "tokens"])
            yield from (rows.slice(i, 1000) for i in range(0, n, 1000))
