"""Batch encoding of texts to token ids, using a ``tokenizers`` vocabulary file."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from batchwright.llm.words import to_byte_buffers, from_byte_buffers

_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 8 << 20


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level vocabulary never merges across word boundaries. For these vocabularies, each
    distinct word in a batch is encoded once, and the first few megabytes of words are cached for
    later batches. This is about five times as fast.
    """

    def __init__(self, path: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._is_wordwise = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in added_tokens.values()
            )
        )
        # Byte-level tokens use one character per byte, so string length equals byte width.
        widths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        widths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._widths = np.bincount(list(widths), list(widths.values())).astype(np.int64)
        self._words = pa.array([], pa.string())
        self._ids = self._encode_each(self._words)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._is_wordwise:
            return self._encode_each(texts)
        words, text_offsets = _split_before_spaces(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        is_miss = indices < 0
        ids = pa.concat_arrays([self._ids, self._encode_words(words.filter(is_miss))])
        indices = np.where(is_miss, len(self._ids) + np.cumsum(is_miss) - 1, indices)
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.filter(is_miss)]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words, concatenating them where safe and splitting the ids by byte offset."""
        is_batchable = pc.match_substring_regex(words, r"(?s)^ .*[!-~]$").to_numpy(
            False
        )
        data, offsets = to_byte_buffers(words.filter(is_batchable))
        chunks = from_byte_buffers(
            data, np.append(offsets[::_WORDS_PER_CALL], offsets[-1]), pa.string()
        )
        ids = self._encode_each(chunks).values
        token_offsets = np.searchsorted(
            np.cumsum(self._widths[ids]), offsets, side="right"
        )
        parts = [
            pa.ListArray.from_arrays(token_offsets, ids),
            self._encode_each(words.filter(~is_batchable)),
        ]
        positions = np.where(
            is_batchable,
            np.cumsum(is_batchable),
            len(parts[0]) + np.cumsum(~is_batchable),
        )
        return pa.concat_arrays(parts).take(positions - 1)

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array(
            [np.array(e.ids, np.uint32) for e in encodings], pa.list_(pa.uint32())
        )


@cache
def encoder_for(path: str) -> Encoder:
    """Return the encoder for a vocabulary, cached per process."""
    return Encoder(path)


def _split_before_spaces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each space that follows a visible ASCII character.

    Returns the words and each text's offset into them.
    """
    data, offsets = to_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )
