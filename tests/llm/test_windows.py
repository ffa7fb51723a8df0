"""Test that scoring builds and sends only the requested windows. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from batchwright.llm.arrays import splitmix64
from batchwright.llm.kneser_ney import ContextLayout
from batchwright.llm.ngrams import pack_narrow, pack_runs, unpack_narrow
from batchwright.llm.words import split_words

TEXTS = ["", " The cat  saw\tthe dog ", "\n", "dog", "a b the c the the d é", " "]


@pytest.mark.parametrize("texts", [TEXTS, TEXTS[3:5], [""], []])
def test_split_words_ignores_leading_and_trailing_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [text.lower().encode().split() for text in texts]
    hashes = [
        xxhash.xxh3_64_intdigest(word) for text_words in expected for word in text_words
    ]
    assert words.per_text.tolist() == list(map(len, expected))
    assert words.distinct[words.places].tolist() == hashes
    assert words.distinct.tolist() == list(dict.fromkeys(hashes))


@pytest.mark.parametrize("order", [2, 3, 5])
@pytest.mark.parametrize("texts", [TEXTS, [""]])
def test_windows_in_matches_filtering_all_windows_by_shard(order, texts):
    vocabulary = split_words(pa.array(["the dog"])).distinct
    layout = ContextLayout(order, 7, vocabulary, np.array([1, 3, 1, 7, 2], np.uint32))
    windows, token_counts = layout.windows(pa.array(texts))
    text_indices = np.repeat(np.arange(len(texts)), token_counts)
    for remainder in range(4):
        shard_mask = np.arange(7) % 3 == remainder
        actual, window_counts = layout.windows_in(shard_mask, pa.array(texts))
        is_selected = shard_mask[layout.shard_of(windows)]
        assert actual.tolist() == windows[is_selected].tolist()
        assert (
            window_counts.tolist()
            == np.bincount(text_indices[is_selected], minlength=len(texts)).tolist()
        )


def test_narrow_blocks_are_smaller_and_round_trip_all_ids():
    # Mimic natural text: a few words are frequent, and the rarest use their hashes as IDs.
    ranks = (2 ** np.random.default_rng(1).uniform(0, 19, (9000, 3))).astype(np.uint64)
    ids = np.where(ranks < 2**18, ranks, splitmix64(ranks))
    ids[:2] = [[0, 2**32 - 2, 2**32 - 1], [2**32, 2**63 + 1, 2**64 - 1]]
    starts = np.array([0, 1, 4000])
    blocks = pack_narrow(starts, ids)
    assert unpack_narrow(pa.array(blocks), 3).tolist() == ids.tolist()
    assert sum(map(len, blocks)) < sum(map(len, pack_runs(starts, ids)))
    assert pack_narrow(starts[:0], ids[:0]) == []
