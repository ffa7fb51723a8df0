"""Vectorized tokenization, word hashing and byte buffer conversion for batches of text."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from batchwright.llm.arrays import concat_ranges, splitmix64, lengths_to_offsets

# Bytes of text per scan window, sized so the working arrays fit in the CPU cache.
_SCANNED_AT_ONCE = 1 << 19

# Words are read in 8-byte chunks. The last chunk is padded with 0xFF, which never occurs in UTF-8.
_CHUNK_BYTES = 8
_PADDING_MASKS = ~np.array(
    [(1 << 8 * length) - 1 for length in range(_CHUNK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class HashedTokens:
    """The flattened, dictionary-encoded word hashes of a batch of texts.

    Word i has the 64-bit hash ``distinct[places[i]]``, and text j has ``per_text[j]`` words.
    """

    distinct: np.ndarray
    places: np.ndarray
    per_text: np.ndarray


TokenizerFn = Callable[[pa.StringArray], HashedTokens]


def split_words(texts: pa.StringArray) -> HashedTokens:
    """Lowercase A-Z, split on ASCII whitespace and hash the words. Texts must not be null."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    distinct = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    indices = encoded.indices.to_numpy()
    ends = np.cumsum(pc.list_value_length(tokens).to_numpy())
    # Surrounding whitespace produces empty tokens, which are cheaper to drop after encoding.
    if (empty_index := pc.index(encoded.dictionary, "").as_py()) >= 0:
        is_empty = indices == empty_index
        ends -= np.searchsorted(np.flatnonzero(is_empty), ends)
        distinct = np.delete(distinct, empty_index)
        indices = indices[~is_empty]
        indices -= indices > empty_index
    return HashedTokens(distinct, indices, np.diff(ends, prepend=0))


def scan_words(texts: pa.StringArray) -> HashedTokens:
    """Tokenize like ``split_words`` but with different hashes, for texts that are read repeatedly.

    Words are hashed directly from the buffer without creating strings, which is several times faster.
    """
    lowered = pc.ascii_lower(texts).cast(pa.binary())
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(lowered, b"", b" " * _CHUNK_BYTES)
    )
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    hashes = [np.empty(0, np.uint64)]
    word_offsets = np.zeros(len(offsets), np.int64)
    low = 0
    while low < len(data):
        high = min(low + _SCANNED_AT_ONCE, len(data) - 1)
        high += is_whitespace[high:].argmax() + 1
        boundaries = np.flatnonzero(np.diff(is_whitespace[low:high], prepend=True))
        starts = boundaries[::2] + low
        hashes.append(_hash_words(data, starts, boundaries[1::2] - boundaries[::2]))
        word_offsets += np.searchsorted(starts, offsets)
        low = high
    indices, distinct = pd.factorize(
        np.concatenate(hashes), size_hint=word_offsets[-1] // 4
    )
    return HashedTokens(distinct, indices, np.diff(word_offsets))


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 offsets."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array as a zero-copy view of ``data``, delimited by ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word by summing its chunk hashes, each salted with its offset in the word."""
    chunks = np.ndarray(len(data) - _CHUNK_BYTES + 1, "<u8", data, strides=1)

    def hash_chunks(word_idx: np.ndarray | slice, offsets: np.ndarray) -> np.ndarray:
        padding = _PADDING_MASKS.take(lengths[word_idx] - offsets, mode="clip")
        return splitmix64(
            (chunks[starts[word_idx] + offsets] | padding) ^ splitmix64(offsets)
        )

    hashes = hash_chunks(slice(None), np.zeros(1, np.int64))
    long_idx = np.flatnonzero(lengths > _CHUNK_BYTES)
    tail_counts = (lengths[long_idx] - 1) // _CHUNK_BYTES
    tail_hashes = hash_chunks(
        np.repeat(long_idx, tail_counts),
        concat_ranges(np.ones_like(tail_counts), tail_counts) * _CHUNK_BYTES,
    )
    hashes[long_idx] += np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts))
    return hashes
