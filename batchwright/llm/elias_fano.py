"""Compressed integer arrays that support vectorized lookups without decompression.

``encode`` returns a flat array of 64-bit words. Each class is a view over such an array, so it
works with both memory-mapped files and in-memory data.
"""

from functools import cached_property

import numpy as np

from batchwright.llm.arrays import lengths_to_offsets

# Number of queries per word of high bits at which a full scan becomes faster than binary search.
_FULL_SCAN_THRESHOLD = 2

# Maximum value width that always fits in a single unaligned 8-byte read.
_MAX_SINGLE_READ_BITS = 57


class PackedInts:
    """Frame-of-reference bit-packed integers. Layout: bit width, minimum value, packed offsets."""

    def __init__(self, words: np.ndarray):
        self._width, self._least = map(int, words[:2].view(np.int64))
        self._bits = words[2:]
        self._from_byte = np.ndarray(
            self._bits.nbytes - 7, "<i8", self._bits, strides=1
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min()) if len(values) else 0
        offsets = (values - min_value).astype(np.uint64)
        width = int(offsets.max(initial=0)).bit_length()
        word_idx, shift = _word_and_shift(np.arange(len(values)) * width)
        bits = np.zeros(len(values) * width // 64 + 2, np.uint64)
        np.add.at(bits, word_idx, offsets << shift)
        np.add.at(bits, word_idx + 1, offsets >> 1 >> (63 - shift))
        return np.concatenate([np.array([width, min_value]).view(np.uint64), bits])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        if self._width > _MAX_SINGLE_READ_BITS:
            word_idx, shift = _word_and_shift(bit_offsets)
            bits = self._bits[word_idx] >> shift | self._bits[word_idx + 1] << 1 << (
                63 - shift
            )
            return (bits & ((1 << self._width) - 1)).view(np.int64) + self._least
        values = self._from_byte[bit_offsets >> 3]
        bit_offsets &= 7
        values >>= bit_offsets
        values &= (1 << self._width) - 1
        values += self._least
        return values


class EliasFano:
    """Elias-Fano encoding of n sorted integers below u, using about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits identify its bucket and are
    unary-coded: each bucket starts with a 0 bit, followed by a 1 bit for each of its values.
    """

    def __init__(self, words: np.ndarray):
        self._low_bits, self._buckets, num_high_words = map(int, words[:3])
        self._high = words[3 : 3 + num_high_words]
        self._low = PackedInts(words[3 + num_high_words :])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty, non-decreasing array of non-negative integers."""
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        num_buckets = (int(values[-1]) >> low_bits) + 1
        unary = np.zeros((len(values) + num_buckets + 2 + 63) // 64 * 64, bool)
        unary[(values >> low_bits) + np.arange(len(values)) + 1] = True
        high = np.packbits(unary, bitorder="little").view(np.uint64)
        header = np.array([low_bits, num_buckets, len(high)], np.uint64)
        return np.concatenate(
            [header, high, PackedInts.encode(values & ((1 << low_bits) - 1))]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bucket = self._select(indices, ones=True) - indices - 1
        return bucket << self._low_bits | self._low[indices]

    def decode(self) -> np.ndarray:
        """Decode all values in a single pass."""
        indices = np.arange(len(self._ones))
        return (self._ones - indices - 1) << self._low_bits | self._low[indices]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._low_bits, self._buckets)
        target_low = targets & ((1 << self._low_bits) - 1)
        start = self._select(bucket, ones=False) - bucket
        end = self._select(bucket + 1, ones=False) - bucket - 1
        active = np.flatnonzero(start < end)
        base = start[active]
        width = (end - start)[active]
        keys = target_low[active]
        while len(active):
            half = width >> 1
            is_below = self._low[base + half] < keys
            base = base + (half + 1) * is_below
            width = (width - is_below) >> 1
            start[active] = base
            pending = np.flatnonzero(width)
            active = active[pending]
            base = base[pending]
            width = width[pending]
            keys = keys[pending]
        return start, (start < end) & (self._low[start] == target_low)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in the high bits of each rank's 1 bit (0 bit if not ``ones``)."""
        if len(ranks) >= _FULL_SCAN_THRESHOLD * len(self._high):
            return (self._ones if ones else self._zeros)[ranks]
        word_ranks = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(word_ranks, ranks, side="right") - 1
        bits = self._high[word_idx] if ones else ~self._high[word_idx]
        remaining = (ranks - word_ranks[word_idx]).astype(np.uint8)
        shift = np.zeros(len(ranks), np.uint8)
        for half in (32, 16, 8, 4, 2, 1):
            popcount = np.bitwise_count(bits >> shift & ((1 << half) - 1))
            in_upper_half = remaining >= popcount
            remaining -= popcount * in_upper_half
            shift += np.uint8(half) * in_upper_half
        return word_idx * 64 + shift

    @cached_property
    def _ones(self) -> np.ndarray:
        return _find_set_bits(self._high)

    @cached_property
    def _zeros(self) -> np.ndarray:
        return _find_set_bits(~self._high)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._high).astype(np.int64))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return np.arange(len(self._high)) * 64 - self._ones_before


def _find_set_bits(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
    )


def _word_and_shift(bit_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_offsets >> 6, (bit_offsets & 63).astype(np.uint64)
