"""Monotone sequences in Elias-Fano form, searched in bulk.

The high bits of n sorted numbers are written in unary into a bit vector of about 2n bits, the low
bits side by side in the smallest whole type that holds them. Element i is found by selecting the
i-th one; the first element at or after a number by selecting the zeros that end its bucket.
"""

from __future__ import annotations

import tempfile

import numpy as np

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file without a name, which goes when the array does."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.asarray(np.memmap(file, array.dtype, "r", shape=array.shape))


def select_in_word(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The place of the one with this rank in each 64-bit word, by halves."""
    place, rank = np.zeros(len(words), np.int64), rank.copy()
    for width in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(words & np.uint64((1 << width) - 1)).astype(np.int64)
        up = rank >= ones
        rank[up] -= ones[up]
        place[up] += width
        words = np.where(up, words >> np.uint64(width), words)
    return place


class EliasFano:
    def __init__(self, values: np.ndarray):
        """``values``: sorted unsigned 64-bit numbers."""
        self.size = len(values)
        values = values.astype(np.uint64)
        self.base = values[0] if self.size else np.uint64(0)
        reach = int(values[-1] - self.base) if self.size else 0
        self.low_bits = max(0, (reach // max(1, self.size)).bit_length() - 1)
        values = values - self.base
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.last_high = int(high[-1]) if self.size else 0
        bits = np.zeros(-(-(self.size + self.last_high + 1) // 64) * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= self.low_bits)
        self.words, self.ones = mapped(words), mapped(ones)
        self.zeros = mapped(np.arange(len(ones)) * 64 - ones)
        self.low = mapped((values & np.uint64((1 << self.low_bits) - 1)).astype(kind))

    def get(self, at: np.ndarray) -> np.ndarray:
        """The elements at these places."""
        word = np.searchsorted(self.ones, at, "right") - 1
        place = word * 64 + select_in_word(self.words[word], at - self.ones[word])
        return self.base + (((place - at).astype(np.uint64) << np.uint64(self.low_bits)) | self.low[at])

    def up_to(self, high: np.ndarray) -> np.ndarray:
        """How many elements have these high bits or lower ones."""
        word = np.searchsorted(self.zeros, high, "right") - 1
        return word * 64 + select_in_word(self.words[word] ^ ALL, high - self.zeros[word]) - high

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """The place of the first element at or after each number, ``size`` if there is none."""
        result = np.where(wanted <= self.base, 0, self.size)
        if not self.size:
            return result
        high = np.where(wanted > self.base, (wanted - self.base) >> np.uint64(self.low_bits), ALL >> np.uint64(1)).astype(np.int64)
        live = np.flatnonzero(high <= self.last_high)
        high, low = high[live], (wanted[live] - self.base) & np.uint64((1 << self.low_bits) - 1)
        end = self.up_to(high)
        at = np.zeros(len(live), np.int64)
        at[high > 0] = self.up_to(high[high > 0] - 1)
        # Within a bucket the low bits are sorted.
        going = np.flatnonzero(at < end)
        while going.size:
            middle = (at[going] + end[going]) >> 1
            below = self.low[middle] < low[going]
            at[going[below]], end[going[~below]] = middle[below] + 1, middle[~below]
            going = going[at[going] < end[going]]
        result[live] = at
        return result
