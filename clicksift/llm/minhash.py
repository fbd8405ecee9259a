"""SuperMinHash signatures, computed for many sets at once."""

from __future__ import annotations

import numpy as np

from clicksift.llm.words import mixed

_LEVEL = 24  # bits of a value below its rank


def super_minhash(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Signatures of the sets `hashes[bounds[i]:bounds[i + 1]]`, one row of `size` values each.

    Every element draws a random permutation of the positions and offers `rank + random fraction` to
    the position at each rank; a position keeps the least offer. Ranks are visited one at a time for
    all elements together. A set stops as soon as each of its positions holds an offer of the
    current rank or less, because later ranks cannot lower it. Two positions are equal with a
    probability of the sets' Jaccard similarity, and the shared permutation makes the share of equal
    positions vary less than independent hash functions do. An empty set keeps the largest value in
    every position.
    """
    if not 2 <= size <= 256:
        raise ValueError("a signature has 2 to 256 values")
    sets = len(bounds) - 1
    least = np.full(sets * size, np.iinfo(np.uint32).max, np.uint32)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    ranks = None
    for rank in range(size):
        draw = mixed(hashes + mixed(np.array([rank + 1], np.uint64)))
        other = (rank + (((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size - rank)) >> np.uint64(32))).astype(np.int64)
        row = np.arange(len(hashes))
        if ranks is None:
            position = other
        else:
            position = ranks[row, other].astype(np.int64)
            ranks[row, other] = ranks[:, rank]
            ranks[:, rank] = position
        offer = (np.uint32(rank << _LEVEL) | (draw >> np.uint64(64 - _LEVEL)).astype(np.uint32)).astype(np.uint32)
        np.minimum.at(least, owner * size + position, offer)
        open_sets = least.reshape(sets, size).max(axis=1, initial=0) >= np.uint64((rank + 1) << _LEVEL)
        stay = open_sets[owner]
        if not stay.any():
            break
        if ranks is None:
            ranks = np.tile(np.arange(size, dtype=np.uint8), (int(stay.sum()), 1))
            row, first = np.arange(len(ranks)), other[stay]
            ranks[row, first], ranks[:, 0] = 0, first
        elif not stay.all():
            ranks = ranks[stay]
        hashes, owner = hashes[stay], owner[stay]
    return least.reshape(sets, size)
