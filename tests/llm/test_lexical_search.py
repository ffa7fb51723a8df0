"""Check tiled BM25 ranking against brute-force scoring with exact Python integers."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from batchwright.llm import lexical_search
from batchwright.llm.lexical_search import (
    DocumentTile,
    ItemTile,
    rank_documents,
    score_tile,
)
from batchwright.llm.queries import ranked_documents
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(items, docs, k, k1_tenths=8, b_percent=75):
    doc_terms = [
        (doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))
    ]
    total_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    idf = {
        t: floor(1000 * log((2 * len(doc_terms) + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }
    length_norms = [
        100 - b_percent + b_percent * t.total() * len(doc_terms) // total_terms
        for _, t in doc_terms
    ]
    for item_id, text in items:
        query_terms, candidates = count_terms(text), []
        for (doc_id, terms), length_norm in zip(doc_terms, length_norms, strict=True):
            impacts = {
                term: 10**9
                * terms[term]
                // (1000 * terms[term] + k1_tenths * length_norm)
                for term in query_terms.keys() & terms.keys()
            }
            if score := sum(
                query_terms[t] * idf[t] * impact for t, impact in impacts.items()
            ):
                candidates.append((-score, doc_id))
        for rank, (neg_score, doc_id) in enumerate(sorted(candidates)[:k], 1):
            yield item_id, rank, doc_id, -neg_score


def ranking(spark, items, docs, k, **settings):
    items_df = with_conflicting_columns(
        table(spark, items, "item_id bigint, text string")
    )
    docs_df = with_conflicting_columns(
        table(spark, docs, "doc_id bigint, text string")
    ).repartition(2)
    return sorted(
        map(tuple, rank_documents(items_df, docs_df, k, **settings).collect())
    )


def test_edge_case_text_ranking_matches_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a_b A-B a.b[0]`{~\x7f",
        "ÜNÏ ünï",
        "?!",
        "again and again",
    ]
    items = list(enumerate(texts))
    docs = list(enumerate(texts * 2, -5))
    assert ranking(spark, items, docs, 3) == sorted(brute_force_bm25(items, docs, 3))


def test_result_does_not_depend_on_blocks_or_tiles(spark):
    large_vocab_text = " ".join(
        f"w{word_id}" for word_id in range(3 * lexical_search.TILE_TERMS)
    )
    items = [
        *((i, generate_text(i, 8, 900)) for i in range(150)),
        (150, large_vocab_text),
    ]
    docs = [
        *((i, generate_text(-i, 1 + i % 40, 900)) for i in range(1300)),
        (1300, large_vocab_text),
    ]
    settings = {"k1_tenths": 12, "b_percent": 40}
    actual = ranking(spark, items, docs, 4, block_bytes=9000, **settings)
    assert actual == sorted(brute_force_bm25(items, docs, 4, **settings))


def test_breaks_ties_by_smallest_id_across_tiles_and_tasks(spark):
    docs = [
        (i * 7919 % 4001, "hot text" if i % 3 else f"other {i}") for i in range(4001)
    ]
    items = [(1, "HOT"), (2, "other"), (3, "absent")]
    assert ranking(spark, items, docs, 10) == sorted(brute_force_bm25(items, docs, 10))


def test_scores_beyond_double_precision_are_exact():
    terms = np.arange(5000, dtype=np.int32)
    weights = np.random.default_rng(0).integers(1, 2**30, len(terms))
    counts = [int(term) % 97 + 1 for term in terms]
    posting = {"doc_id": [1], "terms": [terms], "counts": [counts], "damping": [801]}
    item_tile = ItemTile(
        np.array([1]), terms, np.zeros(len(terms), int), terms, weights
    )
    expected = sum(
        int(w) * (10**9 * n // (1000 * n + 801)) for w, n in zip(weights, counts)
    )
    assert expected > 2**60
    assert score_tile(item_tile, DocumentTile(pa.record_batch(posting))).tolist() == [
        [expected]
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    items = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "a")]
    docs = [(7, "a"), (7, "a"), (8, "b c"), (9, "c")]
    expected = sorted(brute_force_bm25([(1, "a"), (2, "a b")], docs, 5))
    assert ranking(spark, items, [*docs, (None, "a")], 5) == expected


@pytest.mark.parametrize(
    ("items", "docs"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], [(1, "")]),
    ],
)
def test_empty_input_or_text_returns_no_rows(spark, items, docs):
    assert ranking(spark, items, docs, 3) == []


def test_query_ranks_all_documents_for_every_item(spark, corpus, documents):
    items = [
        tuple(r.values())
        for r in pq.read_table(f"{corpus}/benchmark.parquet").to_pylist()
    ]
    expected = brute_force_bm25(
        items, [(doc["doc_id"], doc["text"]) for doc in documents], 10
    )
    assert sorted(map(tuple, ranked_documents(spark, corpus).collect())) == sorted(
        expected
    )
