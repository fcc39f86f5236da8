"""Vectorised hashing of words, shingles and byte windows, straight from Arrow text columns.

Every hash here depends only on the bytes hashed, so equal strings get equal
hashes in every task, batch and run.  Texts are processed in blocks of about
one megabyte, so memory stays flat for any batch or text size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no new collisions)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Every ASCII character but letters and digits ends a word.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64."""
    table = _POWERS.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _POWERS[base] = table
    return table


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about one megabyte: first and last row, bytes, offsets of the rows in them.

    A longer text comes in several pieces, cut after punctuation or white space.
    """
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, "right")) - 1)
        start, stop = int(offsets[first]), int(offsets[last])
        if stop - start <= 2 * BLOCK:
            yield first, last, data[start:stop], offsets[first:last + 1] - start
        else:
            while start < stop:
                end = min(start + BLOCK, stop)
                while end < stop and end < start + 2 * BLOCK and not PUNCTUATION[data[end - 1]]:
                    end += 1
                yield first, last, data[start:end], np.array([0, end - start])
                start = end
        first = last


def prefix_hash(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running sums from which ``span_hash`` gets the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of the bytes behind ``sums``."""
    inverse = _powers(_INVERSE, len(sums))
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + lengths)


def word_hashes(column: pa.Array | pa.ChunkedArray,
                separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text, A-Z read as a-z.

    Words are maximal runs of bytes that are no separators (by default space
    and 0x09-0x0D).  Returns the hashes in text order and the n + 1 offsets of
    each text's words.
    """
    data, offsets = text_bytes(column)
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            end = _cut(data, offsets, separators, at, end)
        part = data[at:end]
        word = ~separators[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        edges = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end, "left")] - at
        first[edges] = word[edges]
        starts = np.flatnonzero(first)
        last = word.copy()
        last[:-1] &= ~word[1:]
        last[edges - 1] = word[edges - 1]
        ends = np.flatnonzero(last) + 1
        hashes.append(span_hash(prefix_hash(part, FOLDED_CODES), starts, ends))
        begins.append(starts + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), offsets)


def _cut(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, at: int, end: int) -> int:
    """The last place in (at, end] that splits no word, or the first one after it."""
    row = offsets[np.searchsorted(offsets, end, "right") - 1]
    spaces = np.flatnonzero(separators[data[max(at, row, end - 4096):end]])
    if len(spaces):
        return max(at, row, end - 4096) + int(spaces[-1]) + 1
    if row > at:
        return int(row)
    stop = int(offsets[np.searchsorted(offsets, end, "left")])
    while end < stop:
        spaces = np.flatnonzero(separators[data[end:min(end + BLOCK, stop)]])
        if len(spaces):
            return end + int(spaces[0])
        end = min(end + BLOCK, stop)
    return stop


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, the whole word sequence; a text
    without words has none.
    """
    words, offsets = word_hashes(column)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(size):
        factor = np.uint64(pow(_BASE, k + 1, 1 << 64))
        rolled[:len(words) - k] += words[k:] * factor
    rolled = mix(rolled)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(rolled[start:end - size + 1]))
        elif end > start:
            factors = np.array([pow(_BASE, k + 1, 1 << 64) for k in range(end - start)], np.uint64)
            sets.append(mix(np.sum(words[start:end] * factors, keepdims=True, dtype=np.uint64)
                            + np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
