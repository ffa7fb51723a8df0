"""Check the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from batchwright.llm import chosen_paths
from batchwright.llm.chosen_paths import min_runs_for_recall
from batchwright.llm.jaccard_join import cluster_by_jaccard, count_pairwise_overlaps
from batchwright.llm.queries import near_duplicate_classes
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    table,
    tokenize_words,
)


def brute_force_jaccard_join(texts, width=5, threshold=0.8):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, bool(words)))
        return {b" ".join(words[start : start + width]) for start in starts}

    shingles = {
        doc_id: build_shingles(tokenize_words(text)) for doc_id, text in texts.items()
    }
    rows = {i: {"doc_id": i, "class_id": i, "n_links": 0} for i in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
        ):
            rows[a]["n_links"] += 1
            rows[b]["n_links"] += 1
            root_id, merged_id = sorted([rows[a]["class_id"], rows[b]["class_id"]])
            for row in rows.values() if root_id != merged_id else []:
                if row["class_id"] == merged_id:
                    row["class_id"] = root_id
    return rows


def drop_link_counts(rows):
    return {
        i: {"doc_id": i, "class_id": row["class_id"], "is_linked": row["n_links"] > 0}
        for i, row in rows.items()
    }


def make_numbered_words(prefix, start, count):
    return " ".join(f"{prefix}_{n}" for n in range(start, start + count))


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_handles_edge_cases_duplicates_chains_and_threshold_boundary(
    spark, as_if_large
):
    chain = [make_numbered_words("chain", 8 * step, 104) for step in range(25)]
    at_threshold = [make_numbered_words("on", 0, 44), make_numbered_words("on", 0, 54)]
    below_threshold = [
        make_numbered_words("below", 0, 44),
        make_numbered_words("below", 0, 55),
    ]
    long_near_duplicate = apply_random_edits(EDGE_CASE_TEXTS[-1], 0, 200)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_near_duplicate,
        *chain[::-1],
        *chain[:3],
        *at_threshold,
        *below_threshold,
    ]
    assert collect_by_id(
        cluster_by_jaccard(make_docs_df(spark, texts))
    ) == brute_force_jaccard_join(dict(enumerate(texts)))


def test_skewed_buckets_are_split_or_tiled_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(chosen_paths, "_BLOCK_SETS", 50)
    near_duplicates = [
        apply_random_edits(make_numbered_words("hot", 0, 150), seed, 1 + seed % 3)
        for seed in range(200)
    ]
    shared_prefix_texts = [
        f"{make_numbered_words('passage', 0, 60)} {make_numbered_words(n, 0, n % 70)}"
        for n in range(300)
    ]
    texts = [*near_duplicates, *shared_prefix_texts]
    actual = collect_by_id(
        cluster_by_jaccard(make_docs_df(spark, texts), leaf_sets=8, recall=0.999999)
    )
    assert actual == brute_force_jaccard_join(dict(enumerate(texts)))


def test_clusters_are_unchanged_without_link_counts(spark, monkeypatch):
    monkeypatch.setattr(chosen_paths, "_BLOCK_SETS", 8)
    base_text = make_numbered_words("hot", 0, 150)
    near_duplicates = [apply_random_edits(base_text, seed, 1) for seed in range(200)]
    # Each of these matches one near-duplicate, so the pair is very unlikely to share an initial tile.
    fringe_texts = [
        f"{text} {make_numbered_words(n, 0, 35)}"
        for n, text in enumerate(near_duplicates[:30])
    ]
    unmatched_texts = [
        f"{base_text} {make_numbered_words(f'far{n}', 0, 45)}" for n in range(20)
    ]
    texts = [*fringe_texts, *unmatched_texts, *near_duplicates, *EDGE_CASE_TEXTS]
    result_df = cluster_by_jaccard(
        make_docs_df(spark, texts), recall=0.999999, count_links=False
    )
    assert collect_by_id(result_df) == drop_link_counts(
        brute_force_jaccard_join(dict(enumerate(texts)))
    )


def test_custom_shingle_width_and_threshold(spark):
    texts = [
        apply_random_edits(make_numbered_words(seed % 9, 0, 30), seed, seed % 8)
        for seed in range(90)
    ]
    actual = collect_by_id(
        cluster_by_jaccard(make_docs_df(spark, texts), shingle_words=2, threshold=0.45)
    )
    assert actual == brute_force_jaccard_join(
        dict(enumerate(texts)), width=2, threshold=0.45
    )


def test_pairs_at_threshold_meet_target_recall(spark):
    texts = [
        make_numbered_words(pair, 0, length)
        for pair in range(1500)
        for length in (44, 54)
    ]
    result_df = cluster_by_jaccard(
        make_docs_df(spark, texts), recall=0.95, leaf_sets=3000
    )
    assert 0.95 <= result_df.filter("n_links = 1").count() / len(texts) < 1


def test_min_runs_increase_with_depth_and_recall():
    assert min_runs_for_recall(1.0, 10, 0.999) == 1
    assert min_runs_for_recall(0.8, 1, 0.8) == 1
    assert min_runs_for_recall(0.8, 1, 0.999) < min_runs_for_recall(0.8, 12, 0.999) < 60


def test_handles_empty_input_and_edge_case_ids(spark):
    assert cluster_by_jaccard(make_docs_df(spark, [])).count() == 0
    rows = [(7, "a b"), (7, "a b"), (-9, "A  b"), (None, "a b")]
    result_df = cluster_by_jaccard(
        table(spark, rows, "doc_id bigint, text string")
    ).sort("doc_id")
    assert list(map(tuple, result_df.collect())) == [
        (None, None, 0),
        (-9, -9, 2),
        *[(7, -9, 2)] * 2,
    ]


def test_pairwise_overlaps_match_intersection_sizes():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 9000, size)) for size in (0, 1, 50, 5000, 8000)]
    overlaps = count_pairwise_overlaps(np.concatenate(sets), list(map(len, sets)))
    for a, b in combinations(range(len(sets)), 2):
        assert overlaps[a, b] == overlaps[b, a] == len(np.intersect1d(sets[a], sets[b]))


def test_rejects_invalid_recall(spark):
    with pytest.raises(ValueError):
        cluster_by_jaccard(make_docs_df(spark, ["a"]), recall=1)


def test_query_matches_brute_force(spark, corpus, documents):
    expected = brute_force_jaccard_join(
        {doc["doc_id"]: doc["text"] for doc in documents}
    )
    assert collect_by_id(near_duplicate_classes(spark, corpus)) == expected
