"""Test whitening of weighted, deduplicated vectors against a reference SVD of the full dataset."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from batchwright.llm.queries import whitened_embeddings
from batchwright.llm.whitening import fit_whitening, group_vectors, whiten
from tests.llm.made_up import collect_by_id, table, with_conflicting_columns

NAN, INF = float("nan"), float("inf")


def make_vector_groups(spark, vectors, element_type="double", **kwargs):
    df = table(
        spark, enumerate(vectors), f"vec_id bigint, embedding array<{element_type}>"
    )
    return group_vectors(with_conflicting_columns(df).repartition(3), **kwargs)


def collect_whitened_matrix(result):
    return np.array(
        [
            row["whitened"]
            for _, row in sorted(collect_by_id(result.rows, "vec_id").items())
        ]
    )


def whiten_with_svd(train_vectors, vectors, n_components):
    """Return the whitened vectors and explained variance ratios, computed with an SVD."""
    mean = np.mean(train_vectors, axis=0)
    _, singular_values, axes = np.linalg.svd(train_vectors - mean, full_matrices=False)
    axes *= np.sign([axis[np.abs(axis).argmax()] for axis in axes])[:, None]
    projection = (
        axes[:n_components].T
        / singular_values[:n_components]
        * np.sqrt(len(train_vectors))
    )
    return (vectors - mean) @ projection, (
        singular_values**2 / np.sum(singular_values**2)
    )[:n_components]


def generate_correlated_vectors(num_rows, dimensions):
    rng = np.random.default_rng(num_rows)
    return rng.normal(size=(num_rows, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_duplicate_vectors_collapse_to_one_weighted_row_and_join_back(
    spark, as_if_large, count_copies
):
    distinct = generate_correlated_vectors(200, 6)
    vectors = np.vstack([distinct, np.tile(distinct[:1], (300, 1)), distinct[:20]])
    groups = make_vector_groups(spark, vectors.tolist())
    model = fit_whitening(groups, 4, count_copies=count_copies)
    result = whiten(groups, model)
    expected, variance_ratios = whiten_with_svd(
        vectors if count_copies else distinct, vectors, 4
    )
    assert groups.count == result.distinct.count() == 200
    assert collect_whitened_matrix(result) == pytest.approx(expected, abs=1e-9)
    assert model.explained == pytest.approx(variance_ratios, rel=1e-10)
    assert result.identity_error() < 1e-12


def test_preserves_precision_with_small_variance_and_large_mean(spark):
    offsets = np.rint(4 * generate_correlated_vectors(100, 5)).astype(np.int64)
    groups = make_vector_groups(spark, (offsets + 2**62).tolist(), "bigint")
    model = fit_whitening(groups, 5)
    assert model.centre.sums == tuple(
        100 * 2**62 + int(total) for total in offsets.sum(axis=0)
    )
    assert collect_whitened_matrix(whiten(groups, model)) == pytest.approx(
        whiten_with_svd(offsets, offsets, 5)[0]
    )


def test_extreme_outlier_does_not_degrade_other_components(spark):
    vectors = np.vstack(
        [generate_correlated_vectors(100, 5), [3e9, -2e9, 1e9, 5e9, 4e9]]
    )
    groups = make_vector_groups(spark, vectors.tolist())
    model = fit_whitening(groups, 5)
    assert model.explained == pytest.approx(
        whiten_with_svd(vectors, vectors, 5)[1], rel=1e-5, abs=0
    )
    assert whiten(groups, model).identity_error() < 1e-5


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    collinear = [[0.0, 0.0, 7.0], [-0.0, 0.0, 7.0], [1.0, 1.0, 7.0], [2.0, 2.0, 7.0]]
    invalid = [
        None,
        [],
        [1.0, None, 1.0],
        [NAN, 1.0, 1.0],
        [1.0, -INF, 1.0],
        [1.0] * 100_000,
    ]
    groups = make_vector_groups(spark, collinear + invalid)
    result = whiten(groups, fit_whitening(groups, 3))
    assert groups.count == 3
    assert collect_whitened_matrix(result) == pytest.approx(
        whiten_with_svd(np.array(collinear), np.array(collinear), 1)[0]
    )


def test_equal_variances_yield_identity_covariance(spark):
    groups = make_vector_groups(spark, [[1, 0], [-1, 0], [0, 1], [0, -1]], "int")
    assert whiten(groups, fit_whitening(groups, 2)).identity_error() < 1e-12


@pytest.mark.parametrize("copies", [0, 3])
def test_empty_or_constant_input_has_no_components(spark, copies):
    df = table(
        spark, [(None, [0.1, 0.7])] * copies, "vec_id bigint, embedding array<double>"
    )
    groups = group_vectors(df)
    result = whiten(groups, fit_whitening(groups, 2))
    assert [row.whitened for row in result.rows.collect()] == [[]] * copies
    assert result.identity_error() == 0


def test_fitted_model_whitens_new_vectors_of_same_dimension(spark):
    train_vectors = generate_correlated_vectors(50, 3)
    new_vectors = generate_correlated_vectors(9, 3)
    model = fit_whitening(make_vector_groups(spark, train_vectors.tolist()), 2)
    groups = make_vector_groups(
        spark, new_vectors.tolist() + [[1.0]] * 20, dimensions=3
    )
    assert collect_whitened_matrix(whiten(groups, model)) == pytest.approx(
        whiten_with_svd(train_vectors, new_vectors, 2)[0]
    )
    with pytest.raises(ValueError, match="3 dimensions, not 1"):
        whiten(make_vector_groups(spark, [[1.0]]), model)


def test_query_whitens_all_valid_embeddings(spark, corpus, tmp_path):
    source_vectors = pq.read_table(f"{corpus}/embeddings.parquet")[
        "embedding"
    ].to_pylist()
    valid_vectors = source_vectors + source_vectors[:3] * 40
    vectors = [
        *valid_vectors,
        None,
        *([invalid, *source_vectors[0][1:]] for invalid in (None, NAN, INF)),
    ]
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    columns = {"vec_id": range(len(vectors)), "embedding": embeddings}
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")

    x = np.floor(64 * np.array(valid_vectors)).astype(np.int64) + 1_000_000
    n = len(valid_vectors)
    whitened, variance_ratios = whiten_with_svd(x, x, 32)
    result = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(n, 32) for name in result.column_names
    }
    assert (actual["vec_id"].T == np.arange(n)).all() and (actual["n"] == n).all()
    assert (actual["component"] == np.arange(1, 33)).all()
    assert (actual["deviation"].T == np.square(n * x - x.sum(axis=0)).sum(axis=1)).all()
    assert np.abs(actual["whitened"] - whitened).max() < 1e-7
    assert np.abs(actual["explained"] / variance_ratios - 1).max() < 1e-9
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-10
    )
