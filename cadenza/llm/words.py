"""Word scanning over Arrow text columns, a whole batch of texts at a time.

Texts are split on their UTF-8 bytes.  Every separator used here is an ASCII
byte, and no byte of a multi-byte character is one, so byte classes give the
same words as character classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# True for the bytes that belong to a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTER_OR_DIGIT = np.ones(256, bool)
LETTER_OR_DIGIT[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False

# Bytes with A to Z made lower case, everything else unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SEGMENT = 1 << 20  # bytes hashed at a time
_LONG_WORD = 1 << 16


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows that hold about ``max_bytes`` of text (one row at least)."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    block = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins (one entry more than rows).  Null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


class Words:
    """The words of a column of texts.

    ``data`` holds the bytes of all texts, ``start`` and ``end`` the place of
    every word in it, ``row`` the text each word belongs to, and ``first`` the
    number of each text's first word (one entry more than texts).
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray, lower: bool = False):
        data, at = text_bytes(texts)
        self.data = LOWER[data] if lower else data
        word = inside[self.data]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        edge = at[(at > 0) & (at < len(data))]
        begins[edge] = word[edge]
        ends[edge - 1] = word[edge - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, at)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same for equal words everywhere."""
        return word_hashes(self.data, self.start, self.end)


def _mix(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _powers:
        n = _SEGMENT + _LONG_WORD + 1
        up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
        up[0] = down[0] = 1
        _powers[0] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers[0]


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, which must be in order and not overlap."""
    up, down = _power_tables()
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        if end[i] - start[i] > _LONG_WORD:
            out[i] = int.from_bytes(hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        j = int(np.searchsorted(start, start[i] + _SEGMENT))
        long = np.flatnonzero(end[i:j] - start[i:j] > _LONG_WORD)
        j = i + int(long[0]) if len(long) else j
        a, b = int(start[i]), int(end[j - 1])
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((data[a:b].astype(np.uint64) + np.uint64(1)) * up[:b - a], out=sums[1:])
        s, e = start[i:j] - a, end[i:j] - a
        out[i:j] = _mix((sums[e] - sums[s]) * down[s])
        i = j
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive word hashes, built by doubling."""
    out, have, power, n = None, 0, hashes, 1
    while True:
        if width & n:
            size = max(0, len(hashes) - have - n + 1)
            tail = power[have:have + size]
            out = tail if out is None else _join(out[:size], tail)
            have += n
        if 2 * n > width:
            return out
        power = _join(power[:max(0, len(power) - n)], power[n:])
        n *= 2


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _mix(a * _BASE + b)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n, low = 1, values
    while 2 * n <= width:
        low = np.minimum(low[:max(0, len(low) - n)], low[n:])
        n *= 2
    rest = width - n
    return np.minimum(low[:max(0, len(low) - rest)], low[rest:]) if rest else low


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All integers of many ranges in one array."""
    total = int(length.sum())
    shift = np.repeat(start - (np.cumsum(length) - length), length)
    return np.arange(total) + shift
