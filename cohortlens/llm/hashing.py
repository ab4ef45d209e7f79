"""Words, and hashes of words and of runs of words or bytes, over whole columns of text at once.

A word is a longest run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes have 64 bits and depend on the content alone, so
every task computes the same ones. They are differences of one running sum, which
makes a hash of any length cost the same.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


class Text(NamedTuple):
    """UTF-8 bytes of a column's texts, and where each text starts (and the last ends)."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The text that each byte is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class Words(NamedTuple):
    """Start and end of each word in the bytes, and the text it is in."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread what differs in a hash over all of its bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(n: int, base: int = BASE) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``n`` of them."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def text_of(column: pa.ChunkedArray) -> Text:
    """The column's bytes; a null text has none."""
    whole = pa.concat_arrays([pc.fill_null(c.cast(pa.large_string()), "") for c in column.chunks]
                             or [pa.array([], pa.large_string())])
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int64)[whole.offset:whole.offset + len(whole) + 1] if len(whole) \
        else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return Text(data, offsets - offsets[0])


def lower_ascii(text: Text) -> Text:
    """A-Z in lower case, all else as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return Text(table[text.data], text.offsets)


def words_of(text: Text) -> Words:
    space, n = SPACE[text.data], len(text.data)
    if not n:
        return Words(*(np.zeros(0, np.int64),) * 3)
    before, after = np.r_[True, space[:-1]], np.r_[space[1:], True]
    edges = text.offsets[(text.offsets > 0) & (text.offsets < n)]
    before[edges] = True
    after[edges - 1] = True
    start = np.flatnonzero(~space & before)
    return Words(start, np.flatnonzero(~space & after) + 1, np.searchsorted(text.offsets, start, "right") - 1)


def running(values: np.ndarray) -> np.ndarray:
    """Sums from which ``between`` takes the hash of any run of ``values``."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[:len(values)], out=total[1:])
    return total


def between(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((total[end] - total[start]) * powers(len(total), BASE_INVERSE)[start])


def word_hashes(text: Text, words: Words) -> np.ndarray:
    return between(running(BYTE[text.data]), words.start, words.end)


def windows(hashes: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` values that lies in one text."""
    if len(hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.flatnonzero(row[:len(row) - length + 1] == row[length - 1:])
    return start, between(running(hashes), start, start + length)


def covered(start: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``length`` from one of the starts."""
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + length, -1)
    return np.cumsum(edge[:-1]) > 0


def per_row(mask: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """How many marked places each of ``n`` texts has."""
    return np.bincount(row[mask], minlength=n)


def within(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of ``keys`` that are among ``known`` (sorted); quick when few are."""
    if not len(known) or not len(keys):
        return np.zeros(0, np.int64)
    bits = max(16, min(26, int(len(known)).bit_length() + 5))
    seen = np.zeros(1 << bits, bool)
    shift = np.uint64(11)
    mask = np.uint64((1 << bits) - 1)
    seen[(known >> shift) & mask] = True
    maybe = np.flatnonzero(seen[(keys >> shift) & mask])
    at = np.minimum(np.searchsorted(known, keys[maybe]), len(known) - 1)
    return maybe[known[at] == keys[maybe]]
