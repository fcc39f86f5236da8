"""A compact n-gram trie: Elias-Fano coded levels with quantised probabilities.

A node of one level is numbered by its place there.  Its successors are stored
in the next level as ``node * vocabulary + word``, one monotone sequence for
all nodes, so the words that may follow a context are found by a successor
search that starts at that context.  All arrays lie in one flat buffer, which
can be a memory-mapped file or a broadcast value.
"""

from __future__ import annotations

import numpy as np

KINDS = [np.dtype(kind) for kind in (np.int64, np.uint64, np.uint32, np.uint16)]
STEP = 1 / 4096  # of a decade; probabilities and backoff weights are stored as multiples of it


class EliasFano:
    """A strictly increasing sequence of integers in about 2 + log2(range / length) bits each."""

    def __init__(self, length: int, low_bits: int, low: np.ndarray, high: np.ndarray, zeros: np.ndarray):
        self.length, self.low_bits, self.low, self.high, self.zeros = length, low_bits, low, high, zeros

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        span = int(values[-1]) + 1 if len(values) else 1
        low_bits = max(0, (span // max(len(values), 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)[None, :] & np.uint64(1)).astype(np.uint8)
        high = np.zeros(len(values) + (span >> low_bits) + 2, np.uint8)
        high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))] = 1
        words = _words(high)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))])
        return cls(len(values), low_bits, _words(bits.ravel()), words, zeros.astype(np.uint32))

    def _low(self, place: np.ndarray) -> np.ndarray:
        bit = place.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        value = self.low[word] >> shift
        value |= np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - shift & np.uint64(63)), np.uint64(0))
        return value & np.uint64((1 << self.low_bits) - 1)

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many elements have upper bits below ``high``: the ones before that many zeros."""
        target = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, target, "right") - 1
        left = (target - self.zeros[word]).astype(np.int64)
        bits, place = ~self.high[word], np.zeros(len(high), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = left >= inside
            left -= np.where(skip, inside, 0)
            place += np.where(skip, width, 0)
            bits = np.where(skip, bits >> np.uint64(width), bits)
        return np.where(high > 0, word * 64 + place - target, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        found = np.full(len(values), -1, np.int64)
        upper = values >> self.low_bits
        inside = np.flatnonzero((values >= 0) & (upper < self.length_of_high()))
        if not self.length or not len(inside):
            return found
        low = (values[inside] & ((1 << self.low_bits) - 1)).astype(np.uint64)
        first, last = self._before(upper[inside]), self._before(upper[inside] + 1)
        stop = last.copy()
        while (first < last).any():
            middle = (first + last) >> 1
            less = (first < last) & (self._low(np.minimum(middle, self.length - 1)) < low)
            first, last = np.where(less, middle + 1, first), np.where(less | (first >= last), last, middle)
        hit = (first < stop) & (self._low(np.minimum(first, self.length - 1)) == low)
        found[inside[hit]] = first[hit]
        return found

    def length_of_high(self) -> int:
        return int(self.zeros[-1]) - 64 if self.length else 0


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits packed into 64-bit words, lowest first, with two words to spare."""
    padded = np.zeros((len(bits) // 64 + 3) * 64, np.uint8)
    padded[:len(bits)] = bits
    return np.packbits(padded, bitorder="little").view(np.uint64)


class NgramTrie:
    """Smoothed n-gram probabilities of orders 1 to 3 for a vocabulary of hashed words."""

    def __init__(self, words: np.ndarray, levels: list[EliasFano], scores: list[np.ndarray],
                 backoffs: list[np.ndarray]):
        self.words, self.levels, self.scores, self.backoffs = words, levels, scores, backoffs

    @staticmethod
    def quantise(logs: np.ndarray) -> np.ndarray:
        return np.clip(np.round(-logs / STEP), 0, 65535).astype(np.uint16)

    def to_buffer(self) -> bytes:
        arrays = [self.words, *self.scores, *self.backoffs]
        for level in self.levels:
            arrays += [np.array([level.length, level.low_bits]), level.low, level.high, level.zeros]
        shapes = [number for array in arrays for number in (len(array), KINDS.index(array.dtype))]
        parts = [np.array([len(arrays), *shapes], np.int64).tobytes()]
        for array in arrays:
            parts.append(array.tobytes() + b"\0" * (-array.nbytes % 8))
        return b"".join(parts)

    @classmethod
    def from_buffer(cls, buffer: bytes | np.ndarray) -> NgramTrie:
        """Views on the buffer's arrays; nothing is copied."""
        raw = np.frombuffer(buffer, np.uint8)
        count = int(raw[:8].view(np.int64)[0])
        shape = raw[8:8 + 16 * count].view(np.int64).reshape(-1, 2)
        at, arrays = 8 + 16 * count, []
        for length, kind in shape.tolist():
            dtype = KINDS[kind]
            arrays.append(raw[at:at + length * dtype.itemsize].view(dtype))
            at += -(-length * dtype.itemsize // 8) * 8
        levels = [EliasFano(int(arrays[i][0]), int(arrays[i][1]), *arrays[i + 1:i + 4]) for i in (6, 10)]
        return cls(arrays[0], levels, arrays[1:4], arrays[4:6])

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """The vocabulary's number of each hashed word, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1, np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def score(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of each token after the two before it, ``first`` marking text starts.

        For a token outside the vocabulary it is the backoff weight alone; the
        word's own probability is still to be added.
        """
        size = max(len(self.words), 1)
        previous = np.concatenate([[-1], ids[:-1]])
        previous[first] = -1
        pair = self.levels[0].find(np.where((previous >= 0) & (ids >= 0), previous * size + ids, -1))
        context = np.concatenate([[-1], pair[:-1]])
        context[first] = -1
        triple = self.levels[1].find(np.where((context >= 0) & (ids >= 0), context * size + ids, -1))

        def take(table: np.ndarray, index: np.ndarray) -> np.ndarray:
            if not len(table):
                return np.zeros(len(index))
            return np.where(index >= 0, table[np.maximum(index, 0)], 0) * -STEP

        lower = np.where(pair >= 0, take(self.scores[1], pair),
                         take(self.backoffs[0], previous) + take(self.scores[0], ids))
        return np.where(triple >= 0, take(self.scores[2], triple), take(self.backoffs[1], context) + lower)
