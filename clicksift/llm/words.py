"""Words and word shingles of whole columns of text, hashed with numpy.

An Arrow string column is one run of UTF-8 bytes with offsets. The functions here work on that run
directly, so a text costs a few array operations and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; an array of one 64-bit number per byte then takes 16 MB.
SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 booleans that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Word bytes after lower-casing A-Z: digits, letters and everything outside ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Word bytes: everything but ASCII white space.
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = mixed(_LOWER.astype(np.uint64) + np.uint64(1))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        step = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _INVERSE)
        step[0] = 1
        _powers[kind] = np.cumprod(step, dtype=np.uint64)
    return _powers[kind][:n]


@dataclass
class Words:
    """Words of some texts in reading order."""

    hashes: np.ndarray  # 64-bit hash of each word, A-Z lower-cased
    starts: np.ndarray  # first byte of each word in `data`
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray  # words bounds[i]:bounds[i + 1] belong to text i
    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if pa.types.is_large_string(column.type):
        width = np.int64
    elif pa.types.is_string(column.type):
        width = np.int32
    else:
        column, width = column.cast(pa.large_string()), np.int64
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `most` bytes of text; a longer text stands alone."""
    _, offsets = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def split_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find the maximal runs of word bytes in every text and hash them.

    `word_bytes` may also number several kinds of word bytes from 1; a word then holds one kind.
    """
    data, offsets = utf8(column)
    inside = np.zeros(len(data) + 2, word_bytes.dtype)
    inside[1:-1] = word_bytes[data]
    change = inside[1:] != inside[:-1]
    starts, ends = change & (inside[1:] != 0), change & (inside[:-1] != 0)
    cuts = offsets[1:-1]
    joined = cuts[(inside[cuts] != 0) & (inside[cuts + 1] != 0)]  # a word ends where its text ends
    starts[joined] = ends[joined] = True
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = span_hashes(hash_sums(data), first, last)
    return Words(hashes, first, last, np.searchsorted(first, offsets), data, offsets)


def hash_sums(data: np.ndarray) -> np.ndarray:
    """Sums over the beginnings of some text, from which any span of it can be hashed at once."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _power("up", len(data)), out=total[1:])
    return total


def span_hashes(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the bytes first:last, equal for equal bytes wherever they stand."""
    return mixed((sums[last] - sums[first]) * _power("down", len(sums))[first])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and the bounds of each text's runs.

    A text with fewer words, but not none, has its whole sequence as its only run.
    """
    n = np.diff(words.bounds)
    runs = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    left = np.repeat(words.bounds[1:], runs) - at
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    out = np.minimum(left, size).astype(np.uint64)
    for k in range(size):
        factor = mixed(np.array([k + 1], np.uint64)) | np.uint64(1)
        out += np.where(left > k, padded[at + k], np.uint64(0)) * factor
    return mixed(out), bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeated hashes within each text; what stays is sorted within the text."""
    hashes = hashes.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]
