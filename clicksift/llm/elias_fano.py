"""Ascending whole numbers in little more than two bits each beyond what their density asks for."""

from __future__ import annotations

import struct

import numpy as np

#: Bytes of the upper part between two stored counts; a lookup reads so many.
BLOCK_BYTES = 64
#: Numbers looked up at once; each takes 8 bytes a bit of a block.
AT_ONCE = 4096

_HEAD = struct.Struct("<QQB")


class EliasFano:
    """An encoded array of ascending numbers below 2**64, equal ones included.

    The low bits of each number stand side by side. Its high bits are given by the place of the
    number's mark in a row of bits: as many zeros lie before mark `i` as the high bits say. Stored
    counts of the marks before every block lead to mark `i` without reading what lies before it.
    """

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, counts: np.ndarray):
        self.size, self.low_bits, self.low, self.high, self.counts = size, low_bits, low, high, counts

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        marks = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(-(-(int(marks[-1]) + 1) // (8 * BLOCK_BYTES)) * 8 * BLOCK_BYTES if n else 0, bool)
        bits[marks] = True
        counts = np.cumsum(bits.reshape(-1, 8 * BLOCK_BYTES).sum(axis=1)).astype("<u4")
        low = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, count=low_bits, bitorder="little")
        return cls(n, low_bits, np.packbits(low.reshape(-1), bitorder="little"), np.packbits(bits, bitorder="little"), counts)

    def select(self, places: np.ndarray) -> np.ndarray:
        """The numbers at the given places, counted from 0."""
        places = np.asarray(places, np.int64)
        return np.concatenate([np.zeros(0, np.uint64), *(self._select(places[i : i + AT_ONCE]) for i in range(0, len(places), AT_ONCE))])

    def _select(self, places: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.counts, places, "right")
        before = np.where(block > 0, self.counts[block - 1], 0).astype(np.int64)
        seen = np.cumsum(np.unpackbits(self.high.reshape(-1, BLOCK_BYTES)[block], axis=1, bitorder="little"), axis=1, dtype=np.int16)
        mark = block * 8 * BLOCK_BYTES + (seen <= (places - before)[:, None]).sum(axis=1)
        at = places[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)
        return ((mark - places).astype(np.uint64) << np.uint64(self.low_bits)) | low.sum(axis=1, dtype=np.uint64)

    def tobytes(self) -> bytes:
        return _HEAD.pack(self.size, len(self.high), self.low_bits) + self.counts.tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def read(cls, data: memoryview) -> tuple[EliasFano, memoryview]:
        """Decode the array at the start of `data`; returns it and what follows."""
        size, high_bytes, low_bits = _HEAD.unpack_from(data)
        sizes = [_HEAD.size, high_bytes // BLOCK_BYTES * 4, high_bytes, -(-size * low_bits // 8)]
        ends = np.cumsum(sizes).tolist()
        counts, high, low = (np.frombuffer(data[a:b], kind) for a, b, kind in zip(ends, ends[1:], ("<u4", np.uint8, np.uint8)))
        return cls(size, low_bits, low, high, counts), data[ends[-1] :]
