import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchwright.llm.corpus import tokenizer_path
from batchwright.llm.packing import (
    MAX_OPEN_BINS,
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from batchwright.llm.queries import packed_sequences
from batchwright.llm.token_ids import encoder_for
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "😀",
    "1",
    "!",
    "~",
]
TRICKY_TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def tokenizers():
    names = ("byte_bpe_50k.json", "word_bpe_49k.json")
    return {path: Tokenizer.from_file(path) for path in map(tokenizer_path, names)}


@pytest.fixture(scope="module")
def ids_of(tokenizers):
    tokenizer = tokenizers[tokenizer_path("byte_bpe_50k.json")]
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def expected_pieces(token_ids, capacity):
    ends = range(len(token_ids), 0, -capacity)[::-1]
    for piece, end in enumerate(ends):
        start = max(end - capacity, 0)
        yield piece, start, end - start, np.array(token_ids[start:end], "<u4").tobytes()


def collect_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TRICKY_TEXTS | st.text(max_size=20), min_size=1, max_size=5))
def test_batch_encoding_matches_reference_tokenizer(tokenizers, texts):
    for path, tokenizer in tokenizers.items():
        actual = encoder_for(path).encode(pa.array(["skipped", *texts])[1:]).to_pylist()
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_open_bins_uses_best_fit_and_evicts_fullest_bin(lengths, max_open_bins):
    bins = OpenBins(20, max_open_bins)
    fill_levels = {}
    seen_bin_ids = set()
    for length in lengths:
        bin_id, offset = bins.place(length)
        assert offset == max(
            (n for n in fill_levels.values() if n + length <= 20), default=0
        )
        assert (bin_id in seen_bin_ids) == (offset > 0)
        if offset:
            fill_levels.pop(next(key for key, n in fill_levels.items() if n == offset))
        elif len(fill_levels) == max_open_bins and length < 20:
            fill_levels.pop(max(fill_levels, key=fill_levels.get))
        if offset + length < 20:
            fill_levels[object()] = offset + length
        seen_bin_ids.add(bin_id)


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(generate_text(seed, seed) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "nameless")]
    docs = with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))
    pieces = tokenize_and_split(docs, capacity=64, end_id=2).selectExpr(
        "*", "1 AS lane", "'x' AS offset"
    )
    packed = pack_pieces(pieces, len(rows), capacity=64, open_bins=4, lane_documents=25)

    actual = packed.collect()
    expected = [
        (i, *piece) for i, text in rows for piece in expected_pieces(ids_of(text), 64)
    ]
    assert sorted((row[:5] for row in actual), key=repr) == sorted(expected, key=repr)
    assert sorted(row["copy"] for row in actual if row.doc_id == 3) == [0, 1]
    sequences = collect_by_id(assemble_sequences(packed), "sequence_id")
    assert {
        i: len(row["ids"]) // 4 for i, row in sequences.items()
    } == collect_sequences(actual, 64)
    assert all(
        sequences[r.sequence_id]["ids"].startswith(r.ids, 4 * r.offset) for r in actual
    )


def test_placements_do_not_depend_on_partitioning(spark):
    def collect_placements(docs):
        pieces = tokenize_and_split(docs, capacity=32, end_id=2)
        packed = pack_pieces(pieces, 300, capacity=32, open_bins=8, lane_documents=99)
        return sorted(packed.collect())

    docs = make_docs_df(spark, [generate_text(seed, seed % 20) for seed in range(300)])
    assert collect_placements(docs) == collect_placements(docs.repartition(7))


def test_empty_table(spark):
    pieces = tokenize_and_split(make_docs_df(spark, []), capacity=8, end_id=2)
    assert pack_pieces(pieces, 0, capacity=8).isEmpty()


def test_query_sequence_count_is_near_lower_bound(spark, corpus, documents, ids_of):
    actual = packed_sequences(spark, corpus).collect()
    expected = [
        (doc["doc_id"], *metadata, zlib.crc32(token_bytes))
        for doc in documents
        for *metadata, token_bytes in expected_pieces(ids_of(doc["text"]), 1024)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    sequence_lengths = collect_sequences(actual, 1024)
    lower_bound = ceil(sum(sequence_lengths.values()) / 1024)
    assert len(sequence_lengths) <= 1.02 * lower_bound

    pieces = spark.createDataFrame(actual)
    num_docs = len(documents)
    presorted = pack_pieces(
        pieces, num_docs, capacity=1024, open_bins=4096, longest_first=True
    )
    assert len(collect_sequences(presorted.collect(), 1024)) <= 1.005 * lower_bound


def test_query_packs_online_with_bounded_open_bins(spark, test_data):
    packed = packed_sequences(spark, str(test_data / "sf0.1"))
    ordered_rows = packed.orderBy(
        F.xxhash64("doc_id", "piece", "length", F.lit(0))
    ).collect()
    placements = [(row.sequence_id, row.offset) for row in ordered_rows]
    bounded = OpenBins(1024, MAX_OPEN_BINS)
    unbounded = OpenBins(1024, len(ordered_rows))
    assert placements == [bounded.place(row.length) for row in ordered_rows]
    assert placements != [unbounded.place(row.length) for row in ordered_rows]
