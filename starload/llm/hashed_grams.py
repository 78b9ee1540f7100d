"""Word n-grams of whole text columns, interned in an open-addressed NumPy table.

A chunk's words are copied into one buffer with a single space after each, so every
n-gram is a slice of it. N-grams are hashed with XXH64 and put into a table by linear
probing; a slot is shared only after the bytes were compared. Work that depends on an
n-gram's text is then done once for each slot, and occurrences look their slot up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starload.llm.words import LOWER_ASCII, chunks

# The five primes of XXH64.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

_FIRST = np.array([(int(P1) + int(P2)) % 2**64, P2, 0, 2**64 - int(P1)], np.uint64)  # states of long slices

_LONG_GRAM = 64  # bytes from which on an n-gram's checksum is taken alone


def _crc_table(bits: int) -> np.ndarray:
    """CRC-32 of each value of so many bits, before the usual inversions."""
    crc = np.arange(1 << bits, dtype=np.uint32)
    for _ in range(bits):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1)
    return crc


_ONE_BYTE, _TWO_BYTES = _crc_table(8), _crc_table(16)


def _turned(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))


def _lane(value: np.ndarray, state: np.ndarray | np.uint64) -> np.ndarray:
    return _turned(value * P2 + state, 31) * P1


def _view(data: np.ndarray, kind: str) -> np.ndarray:
    """The integer that starts at each byte of ``data``."""
    width = np.dtype(kind).itemsize
    return np.ndarray((max(0, len(data) - width + 1),), kind, data, strides=(1,))


def xxh64(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """XXH64 (seed 0) of the slices of ``data``, which has eight spare bytes at its end."""
    eight, four = _view(data, "<u8"), _view(data, "<u4")
    h = np.full(len(start), P5)
    at, left = start.copy(), length.copy()
    if len(long := np.flatnonzero(length >= 32)):
        state = np.tile(_FIRST, (len(long), 1))
        while len(some := np.flatnonzero(left[long] >= 32)):
            rows = long[some]
            state[some] = _lane(eight[at[rows, None] + np.arange(0, 32, 8)], state[some])
            at[rows] += 32
            left[rows] -= 32
        total = sum(_turned(state[:, i], bits) for i, bits in enumerate((1, 7, 12, 18)))
        for i in range(4):
            total = (total ^ _lane(state[:, i], np.uint64(0))) * P1 + P4
        h[long] = total
    h += length.astype(np.uint64)
    for width, step in ((8, lambda v, x: _turned(v ^ _lane(eight[x], np.uint64(0)), 27) * P1 + P4),
                        (4, lambda v, x: _turned(v ^ four[x].astype(np.uint64) * P1, 23) * P2 + P3),
                        (1, lambda v, x: _turned(v ^ data[x].astype(np.uint64) * P5, 11) * P1)):
        while len(rows := np.flatnonzero(left >= width)):
            h[rows] = step(h[rows], at[rows])
            at[rows] += width
            left[rows] -= width
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


def _equal(data: np.ndarray, one: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether slices of equal ``length`` hold the same bytes."""
    eight, same = _view(data, "<u8"), np.ones(len(one), bool)
    rows, at = np.arange(len(one)), 0
    while len(rows):
        differs = eight[one[rows] + at] ^ eight[other[rows] + at]
        spare = np.maximum(8 - (length[rows] - at), 0).astype(np.uint64) * np.uint64(8)
        same[rows[(differs << spare) != 0]] = False
        at += 8
        rows = rows[(length[rows] > at) & same[rows]]
    return same


def crc32(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of slices of ``data``, two bytes of all slices at a time, longest slices first."""
    order = np.argsort(np.minimum(length, _LONG_GRAM).astype(np.uint8), kind="stable")[::-1]
    begin, size, two = start[order], length[order], _view(data, "<u2")
    crc, rising = np.full(len(order), 0xFFFFFFFF, np.uint32), size[::-1]
    for at in range(0, _LONG_GRAM, 2):
        n = len(size) - np.searchsorted(rising, at + 2)
        if not n:
            break
        crc[:n] = _TWO_BYTES[(crc[:n] ^ two[begin[:n] + at]) & 0xFFFF] ^ (crc[:n] >> 16)
    odd = np.flatnonzero(size & 1)
    crc[odd] = _ONE_BYTE[(crc[odd] ^ data[begin[odd] + size[odd] - 1]) & 0xFF] ^ (crc[odd] >> 8)
    out = np.empty_like(crc)
    out[order] = ~crc
    for i in np.flatnonzero(length >= _LONG_GRAM):
        out[i] = zlib.crc32(data[start[i]:start[i] + length[i]])
    return out


@dataclass
class Grams:
    """N-grams of the rows ``first`` to ``last``: each occurrence's row (from 0) and slot,
    and for each used slot where its n-gram stands, how long it is and how often it occurs."""

    first: int
    last: int
    words: np.ndarray
    row: np.ndarray
    slot: np.ndarray
    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    count: np.ndarray

    def checksums(self) -> np.ndarray:
        """CRC-32 of the n-gram in each slot."""
        return crc32(self.data, self.start, self.length)


def _interned(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(an occurrence that stands for each slot, slot of each occurrence); empty slots are left out."""
    hashes, n = xxh64(data, start, length), len(start)
    size = 1 << max(1, (2 * n - 1).bit_length())
    table, place, waiting = np.full(size, -1, np.int32), (hashes & np.uint64(size - 1)).astype(np.int64), np.arange(n, dtype=np.int32)
    while len(waiting):
        at = place[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]  # of several that want a slot, one gets it
        holder = table[at]
        same = (hashes[holder] == hashes[waiting]) & (length[holder] == length[waiting])
        same[same] = _equal(data, start[holder[same]], start[waiting[same]], length[waiting[same]])
        waiting = waiting[~same]
        place[waiting] = (place[waiting] + 1) & (size - 1)
    used = np.flatnonzero(table >= 0)
    number = np.zeros(size, np.int32)
    number[used] = np.arange(len(used))
    return table[used], number[place]


def word_grams(texts: pa.Array, separators: np.ndarray, longest: int) -> Iterator[Grams]:
    """All runs of 1 to ``longest`` consecutive words, A-Z lower-cased, a chunk of rows at a
    time. Words are runs of bytes that aren't ``separators``; null texts have none."""
    for first, last, raw, offsets in chunks(texts):
        inside = ~separators[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[offsets] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        of_word = np.cumsum(begins)[inside] - 1
        n = int(begins.sum())
        size = np.bincount(of_word, minlength=n)
        begin = np.cumsum(size + 1) - size - 1
        data = np.full(int(size.sum()) + n + 8, 0x20, np.uint8)
        data[np.arange(len(of_word)) + of_word] = LOWER_ASCII[raw[inside]]
        words = np.diff(np.searchsorted(np.flatnonzero(begins), offsets))
        row, end = np.repeat(np.arange(last - first), words), begin + size
        starts, lengths, rows = [], [], []
        for more in range(min(longest, n)):
            whole = np.flatnonzero(row[:n - more] == row[more:])
            starts.append(begin[whole])
            lengths.append(end[whole + more] - begin[whole])
            rows.append(row[whole])
        start, length, row = (np.concatenate(c) if c else np.zeros(0, np.int64) for c in (starts, lengths, rows))
        holder, slot = _interned(data, start, length)
        yield Grams(first, last, words, row, slot, data, start[holder], length[holder], np.bincount(slot, minlength=len(holder)))
