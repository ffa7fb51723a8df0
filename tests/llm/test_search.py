import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from batchwright.llm.queries import nearest_embeddings
from batchwright.llm.search import Query, Stripe, best_of_task, top_inner_products
from tests.llm.made_up import table, with_conflicting_columns


def make_vectors_df(spark, rows, element_type="bigint"):
    return with_conflicting_columns(
        table(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def search(vectors, k, query_filter="true", **options):
    neighbors = top_inner_products(vectors.filter(query_filter), vectors, k, **options)
    return sorted(map(tuple, neighbors.collect()))


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        ranked_ids = sorted(
            set(range(len(matrix))) - {query_id}, key=lambda i: (-scores[i], i)
        )
        yield from (
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked_ids[:k], 1)
        )


@pytest.mark.parametrize(("dimensions", "largest"), [(64, 128), (3, 2), (21, 2**28)])
def test_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, dimensions, largest
):
    matrix = np.random.default_rng(0).integers(-largest, largest, (3000, dimensions))
    matrix[::3], matrix[10] = matrix[0], 0
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    expected = list(brute_force_top_k(matrix, range(0, 3000, 10), 7))
    assert search(vectors, 7, "vec_id % 10 = 0") == expected
    assert (
        search(vectors, 7, "vec_id % 10 = 0", block_values=200 * (dimensions + 8))
        == expected
    )


def read_quantized_embeddings(data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    return np.floor(256 * np.array(embeddings["embedding"].to_pylist())).astype(
        np.int64
    )


def test_bounds_prune_most_candidates_without_false_negatives():
    matrix = np.random.default_rng(1).normal(size=(2000, 64)) * 0.95 ** np.arange(64)
    stripe = Stripe(np.arange(2000), pa.array(list(matrix)))
    for vector in matrix[:50]:
        scores = matrix @ vector
        candidates, candidate_scores = stripe.survivors(
            Query.of(vector), np.sort(scores)[-5]
        )
        assert set(np.argsort(scores)[-5:]) <= set(candidates) and len(candidates) < 20
        assert candidate_scores == pytest.approx(scores[candidates])


def test_pruning_reduces_multiplications_on_sample_data(test_data, monkeypatch):
    matrix = read_quantized_embeddings(test_data / "sf0.1")
    original_columns = Stripe.columns
    product_counts = []

    def spy_columns(stripe, dimensions, candidates):
        product_counts.append(len(dimensions) * len(candidates))
        return original_columns(stripe, dimensions, candidates)

    monkeypatch.setattr(Stripe, "columns", spy_columns)
    vectors = pa.table({"id": range(len(matrix)), "vector": list(matrix)})
    queries = vectors.take(np.arange(0, len(matrix), 50))
    list(best_of_task(vectors.to_batches(), queries, 5, skip_own_id=True))
    assert sum(product_counts) < 0.6 * len(queries) * matrix.size


def test_query_matches_brute_force(spark, corpus):
    matrix = read_quantized_embeddings(corpus)
    expected = list(brute_force_top_k(matrix, range(0, len(matrix), 50), 5))
    assert sorted(map(tuple, nearest_embeddings(spark, corpus).collect())) == expected


def test_short_vectors_are_not_padded_to_longest_vector(spark):
    vectors = make_vectors_df(
        spark, [(0, [1] * 400_000), *((i, [i]) for i in range(1, 9000))]
    )
    assert search(vectors.coalesce(1), 1, "vec_id < 2") == [
        (0, 1, 8999, 8999),
        (1, 1, 8999, 8999),
    ]


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_rows = [(5, None), (6, [1.0, None]), (7, [nan]), (8, [-inf]), (None, [9.0])]
    valid_rows = [(1, [0.5, 2.0]), (2, [3.0]), (2, [3.0]), (3, [])]
    vectors = make_vectors_df(spark, valid_rows + invalid_rows, "float")
    assert search(vectors, 5, "vec_id < 3") == [
        (1, 1, 2, 1.5),
        (1, 2, 3, 0.0),
        (2, 1, 1, 1.5),
        (2, 2, 3, 0.0),
    ]
    assert search(vectors, 1, "vec_id = 2", skip_own_id=False) == [(2, 1, 2, 9.0)]
    assert search(vectors, 5, "vec_id > 4") == []
    assert search(make_vectors_df(spark, [(1, []), (2, [])]), 5) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]
    assert (
        search(make_vectors_df(spark, [(1, [4])]), 5)
        == search(make_vectors_df(spark, []), 5)
        == []
    )


def test_int64_overflow_raises_only_for_returned_scores(spark):
    vectors = make_vectors_df(
        spark, enumerate([[2**40 + 1, 0], [2**20 + 1, 128], [64, 256], [-(2**40)]])
    )
    expected = [(0, 1, 1, (2**40 + 1) * (2**20 + 1)), (0, 2, 2, (2**40 + 1) * 64)]
    assert search(vectors, 2, "vec_id = 0") == expected
    with pytest.raises(Exception, match="64 bits"):
        search(vectors, 3, "vec_id = 0")
    with pytest.raises(PythonException, match="64 bits"):
        search(make_vectors_df(spark, [(1, [2**40]), (2, [2**40])]), 1)
