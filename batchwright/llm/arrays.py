"""NumPy helpers shared by the corpus operators."""

import numpy as np
import pandas as pd


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of an unsigned integer matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = splitmix64(hashes ^ column)
    return hashes


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def sum_by_row(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group matrix rows by hash and return the distinct rows with their summed counts."""
    codes, _ = pd.factorize(hash_rows(rows))
    first_indices = find_run_starts(np.maximum.accumulate(codes))
    sums = [
        np.bincount(codes, weights.astype(np.float64))
        for weights in np.atleast_2d(counts.T)
    ]
    totals = np.column_stack(sums) if counts.ndim > 1 else sums[0]
    return rows.take(first_indices, axis=0), totals.astype(counts.dtype)


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of a non-negative integer array.

    Sorting values with their indices packed into the low bits is several times as fast as argsort.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)
    packed = np.sort(values << index_bits | np.arange(len(values)))
    sorted_values = packed >> index_bits
    inverse = np.empty(len(values), np.int64)
    is_new = np.diff(sorted_values, prepend=-1) > 0
    inverse[packed & ((1 << index_bits) - 1)] = np.cumsum(is_new) - 1
    return sorted_values[is_new], inverse
