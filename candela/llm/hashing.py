"""Vectorised 64-bit hashes of words, shingles and byte windows in Arrow
string columns.

Each byte maps to a fixed random 64-bit value; the hash of a substring is the
polynomial of those values modulo 2**64, read off two prefix sums. Equal
substrings always hash alike, whichever text, batch or machine they are in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: ASCII white space: the space and 0x09 to 0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = np.arange(256)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED_VALUES = _BYTE_VALUES[_FOLDED]

_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), kept between calls."""
    have = _powers[base]
    if len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have[:n]


class Substrings:
    """Hashes of any substring of a byte array in constant time."""

    def __init__(self, data: np.ndarray, fold_case: bool = False) -> None:
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
        values *= _powers_of(_BASE, len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Of the substrings [start, end)."""
        return (self.sums[ends] - self.sums[starts]) * _powers_of(_BASE_INVERSE, len(self.sums))[starts]

    def all_of_length(self, n: int) -> np.ndarray:
        """Of the substring of n bytes at every position that has one."""
        h = self.sums[n:] - self.sums[:-n]
        h *= _powers_of(_BASE_INVERSE, len(h))
        return h


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about size bytes:
    index of the first text, their bytes, and len + 1 offsets into the bytes.
    Null texts are empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and len + 1 offsets of each text's words.
    Words are runs without ASCII white space and never cross texts."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    last[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and each text's word offsets."""
    starts, ends, words = word_spans(data, offsets)
    return mix(Substrings(data, fold_case=True).hashes(starts, ends)), words


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words at every position that has n words after it."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    h = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        h *= np.uint64(_BASE)
        h += words[i:len(words) - n + 1 + i]
    return mix(h)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Each text's distinct shingles of n words, ascending. A text of fewer
    words has its whole word sequence as its one shingle, a text without words
    an empty set."""
    words, at = word_hashes(data, offsets)
    shingles = sequence_hashes(words, n)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= n:
            sets.append(np.unique(shingles[a:b - n + 1]))
        else:
            sets.append(sequence_hashes(words[a:b], b - a) if b > a else shingles[:0])
    return sets
