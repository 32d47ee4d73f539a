"""Counting quotient filters: compact exact counters for packed integer keys.

A key of ``bits`` bits is permuted by an invertible mix.  Its high bits, the quotient,
name a slot; the other bits, the remainder, are stored in full.  Keys are kept in order,
so a quotient costs about two bits: one for each slot and one for each key in it.
Nothing is lost: the permutation is undone to get the keys back.  Filters over the same
bits merge by merging their sorted keys.
"""

from __future__ import annotations

import struct

import numpy as np

ODD = 0x9E3779B97F4A7C15
HEAD = struct.Struct("<BBQQ")
#: A counter takes one byte; this value says that the count is in the list of large ones.
LARGE = 255


class Permutation:
    """An invertible mix of the integers below 2**bits."""

    def __init__(self, bits: int):
        if not 1 <= bits <= 64:
            raise ValueError("keys have 1 to 64 bits")
        self.bits = bits
        self.mask = np.uint64(2**bits - 1)
        self.shift = np.uint64((bits + 1) // 2)
        self.factor = np.uint64(ODD % 2**bits | 1)
        self.inverse = np.uint64(pow(int(self.factor), -1, 2**bits))

    def mix(self, keys: np.ndarray) -> np.ndarray:
        for _ in range(2):
            keys = keys * self.factor & self.mask
            keys = keys ^ keys >> self.shift
        return keys

    def restore(self, mixed: np.ndarray) -> np.ndarray:
        for _ in range(2):
            mixed = mixed ^ mixed >> self.shift
            mixed = mixed * self.inverse & self.mask
        return mixed

    def ranges(self, mixed: np.ndarray, ranges: int) -> np.ndarray:
        """The range of each mixed key, out of ``ranges`` of equal width."""
        high = mixed >> np.uint64(max(0, self.bits - 32)) << np.uint64(max(0, 32 - self.bits))
        return (high * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def pack(mixed: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of distinct mixed keys in ascending order and their counts."""
    spread = int(mixed[-1] - mixed[0]) + 1 if len(mixed) else 1
    # Whole bytes for the remainder, at least as wide as the usual gap between keys.
    width = min(8, max(0, -(-((spread // max(1, len(mixed))).bit_length() - 1) // 8)))
    low = np.uint64(8 * width % 64)
    slots = np.zeros(len(mixed), np.int64) if width == 8 else (mixed >> low).astype(np.int64)
    first = int(slots[0]) if len(slots) else 0
    ones = slots - first + np.arange(len(slots))
    runs = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, bool)
    runs[ones] = True
    remainders = mixed.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    large = counts >= LARGE
    parts = np.packbits(runs), remainders, np.where(large, LARGE, counts).astype(np.uint8), counts[large].astype("<i8")
    return HEAD.pack(bits, width, len(mixed), first) + b"".join(p.tobytes() for p in parts)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The mixed keys of a filter in ascending order, and their counts."""
    _, width, n, first = HEAD.unpack_from(data)
    body = np.frombuffer(data, np.uint8, offset=HEAD.size)
    # The run bits end with the n-th one; what follows has a known size but for the large counts.
    keys = np.zeros((n, 8), np.uint8)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ones = _first_ones(body, n)
    at = int(ones[-1]) // 8 + 1
    keys[:, :width] = body[at : at + n * width].reshape(n, width)
    mixed = keys.view("<u8").ravel().astype(np.uint64)
    if width < 8:
        mixed |= (ones - np.arange(n) + first).astype(np.uint64) << np.uint64(8 * width)
    at += n * width
    counts = body[at : at + n].astype(np.int64)
    counts[counts == LARGE] = np.frombuffer(data, "<i8", offset=HEAD.size + at + n)
    return mixed, counts


def _first_ones(body: np.ndarray, n: int) -> np.ndarray:
    """Places of the first ``n`` set bits."""
    upto = np.cumsum(np.bitwise_count(body), dtype=np.int64)
    size = int(np.searchsorted(upto, n)) + 1
    return np.flatnonzero(np.unpackbits(body[:size]))[:n]


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of several filters together; sorting joins runs that are in order already."""
    keys, counts = (np.concatenate(p) for p in zip(*filters))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts
