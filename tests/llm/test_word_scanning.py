"""Test that ``scan_words`` and ``split_words`` tokenize identically. All texts are synthetic."""

from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from batchwright.llm import words
from batchwright.llm.kneser_ney import train_kneser_ney
from batchwright.llm.ngrams import BOUNDARY, FIRST_WORD
from tests.llm.made_up import EDGE_CASE_TEXTS, make_docs_df


def assert_same_words(texts):
    actual = words.scan_words(texts)
    expected = words.split_words(texts)
    assert actual.per_text.tolist() == expected.per_text.tolist()
    assert actual.places.tolist() == expected.places.tolist()
    assert len(actual.distinct) == len(expected.distinct)


def test_trained_model_looks_up_words_without_per_word_hash_calls(spark, monkeypatch):
    layout = train_kneser_ney(
        make_docs_df(spark, ["the cat the dog the cat"])
    ).summary.layout
    hash_spy = Mock(wraps=xxhash.xxh3_64_intdigest)
    monkeypatch.setattr(xxhash, "xxh3_64_intdigest", hash_spy)
    texts = pa.array(["The dog CAT"])
    shard_mask = np.ones(layout.shards, bool)
    for windows, _ in (layout.windows(texts), layout.windows_in(shard_mask, texts)):
        assert windows[:, 0].tolist() == [
            FIRST_WORD,
            FIRST_WORD + 2,
            FIRST_WORD + 1,
            BOUNDARY,
        ]
    assert hash_spy.call_count == 0


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS[1:], ["ab", "c", "abc"], ["", " "], []]
)
def test_scan_matches_split_on_edge_cases(texts, kind):
    assert_same_words(pa.array(["skipped", *texts], kind)[1:])


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAzZ@[éÉ😀\x00\x08\t\n\x0b\x0c\r\x0e\x1f !\x85\xa0", max_size=60))
)
def test_scan_matches_split_on_arbitrary_texts(texts):
    assert_same_words(pa.array(texts, pa.string()))


def test_word_hash_depends_on_every_byte_and_its_position():
    tokens = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len, suffix_len in product(range(34), repeat=2)
    ]
    tokens += ["a" + "\x00" * length for length in range(34)]
    tokens += map("".join, product(["12345678", "abcdefgh", "\x00" * 8], repeat=4))
    tokens += ["x" * 2_000_000 + suffix for suffix in "yz"]
    assert len(words.scan_words(pa.array([" ".join(tokens)])).distinct) == len(tokens)


@pytest.mark.parametrize("at_once", [1, 7, 100])
def test_word_hash_is_independent_of_offset_and_chunk_size(monkeypatch, at_once):
    tokens = ["é" * length + "x" * (length % 3) for length in range(1, 20)]
    expected_hashes = [
        words.scan_words(pa.array([token])).distinct.item() for token in tokens
    ]
    monkeypatch.setattr(words, "_SCANNED_AT_ONCE", at_once)
    actual = words.scan_words(
        pa.array([" ".join(tokens), "", "\t\n".join(tokens[::-1])])
    )
    assert (
        actual.distinct[actual.places].tolist()
        == expected_hashes + expected_hashes[::-1]
    )
    assert actual.per_text.tolist() == [len(tokens), 0, len(tokens)]
