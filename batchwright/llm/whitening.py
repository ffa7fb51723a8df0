"""PCA whitening: project embeddings onto their principal axes and scale each to unit variance.

Vectors are deduplicated first, within each task and then across tasks. A vector that occurs a
billion times becomes one weighted row: it enters the covariance once, is whitened once, and is
then joined back to all its ids. Tasks centre vectors before multiplying them, which avoids
catastrophic cancellation when the variance is small relative to the mean. Only sums per dimension,
or per pair of dimensions, are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from batchwright.llm.tasks import Batches, Columns, map_batches
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import Sized, join_dimension
from batchwright.operators.partitions import coalesce_for_sketching
from batchwright.sources.scratch import Scratch, materialize

# Join on two hashes of the vector to avoid shuffling the full vector as the join key.
_FINGERPRINT = {"hash_a": "xxhash64(vector)", "hash_b": "xxhash64(1, reverse(vector))"}

# Thresholds relative to the largest variance. Below the first, a single covariance pass loses
# precision to rounding; below the second, a variance is indistinguishable from zero.
_BLURRED, _VANISHING = 1e-8, 1e-24

_ROW_OVERHEAD_BYTES = 96


@dataclass(frozen=True)
class VectorGroups:
    """A table's valid ``rows`` and its ``distinct`` vectors, with their counts in ``copies``."""

    rows: DataFrame
    distinct: DataFrame
    count: int
    dimensions: int


@dataclass(frozen=True)
class Centroid:
    """A mean stored as total ``weight`` and weighted ``sums`` per dimension, exact for integers."""

    weight: int
    sums: tuple[int, ...] | tuple[float, ...]

    def subtracted_from(self, vectors: pa.ListArray) -> np.ndarray:
        """Return ``vectors`` as a mean-centred matrix.

        For integer vectors, subtract the mean's integer part first so large values keep precision.
        """
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), len(self.sums))
        if isinstance(self.sums[0], float):
            return matrix - np.divide(self.sums, self.weight)
        quotient, remainder = np.array(
            [divmod(total, self.weight) for total in self.sums]
        ).T
        return (matrix - quotient) - remainder / self.weight


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted transform. The columns of ``axes`` are unit eigenvectors, by descending variance."""

    centre: Centroid
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    counts_copies: bool

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)


@dataclass(frozen=True)
class WhitenedVectors:
    """The output of ``whiten``.

    ``rows`` has vec_id, vector and ``whitened``; ``distinct`` has one result per distinct vector.
    """

    rows: DataFrame
    distinct: DataFrame

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the output covariance and the identity."""
        centre = _compute_centre(self.distinct)
        identity = np.eye(len(centre.sums))
        return float(
            np.abs(_compute_covariance(self.distinct, centre) - identity).max(initial=0)
        )


def group_vectors(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    dimensions: int | None = None,
    scratch: Scratch | None = None,
) -> VectorGroups:
    """Group identical vectors. Integers stay exact; other numeric types are cast to double.

    Rows are dropped if the vector is null or empty, has a null or non-finite element, or has a
    length other than ``dimensions`` (by default the most common length, or the shortest on a tie).
    Duplicate rows and rows with a null id are all counted. Other columns are ignored.
    """
    is_integral = isinstance(
        rows.schema[vector_column].dataType.elementType, IntegralType
    )
    element_type = "bigint" if is_integral else "double"
    valid_df = rows.select(
        F.col(id_column).alias("vec_id"),
        F.col(vector_column).cast(f"array<{element_type}>").alias("vector"),
    ).filter("size(vector) > 0 AND forall(vector, x -> abs(double(x)) < double('inf'))")
    distinct_df = materialize(
        aggregate(valid_df, ["vector"], copies="count(*)"), scratch
    )

    lengths_df = distinct_df.selectExpr("size(vector) AS length", "copies")
    if dimensions is not None:
        lengths_df = lengths_df.filter(f"length = {dimensions}")
    length_counts_df = aggregate(
        lengths_df, ["length"], copies="sum(copies)", vectors="count(*)"
    )
    length, _, count = length_counts_df.orderBy(F.desc("copies"), "length").first() or (
        0,
        0,
        0,
    )
    size_filter = f"size(vector) = {length}"
    return VectorGroups(
        valid_df.filter(size_filter), distinct_df.filter(size_filter), count, length
    )


def fit_whitening(
    groups: VectorGroups, components: int, *, count_copies: bool = True
) -> WhiteningModel:
    """Fit a whitening model with up to ``components`` principal axes, using all vectors.

    Each vector is weighted by its count, or by 1 if ``count_copies`` is false so that boilerplate
    does not bias the axes. The covariance is normalized by the total weight. Zero-variance
    directions cannot be scaled and are dropped, so fewer than two distinct vectors yield no axes.
    Axes with equal variance are chosen arbitrarily. Each axis's largest entry is made positive.
    """
    if components < 1:
        raise ValueError("components must be positive")
    components = min(components, groups.count - 1)
    weighted_df = groups.distinct.selectExpr("vector", _weight_expr(count_copies))
    centre = _compute_centre(weighted_df)
    covariance = _compute_covariance(weighted_df, centre)
    variances, axes = (array[..., ::-1] for array in np.linalg.eigh(covariance))
    if np.any(variances[:components] < _BLURRED * variances[:1]):
        variances, axes = _refine_eigenpairs(
            _compute_covariance(weighted_df, centre, axes), axes
        )

    selected = np.flatnonzero(variances[:components] > _VANISHING * variances[:1])
    signs = np.sign([axis[np.abs(axis).argmax()] for axis in axes.T[selected]])
    total = float(np.trace(covariance))
    return WhiteningModel(
        centre, axes[:, selected] * signs, variances[selected], total, count_copies
    )


def whiten(
    groups: VectorGroups, model: WhiteningModel, scratch: Scratch | None = None
) -> WhitenedVectors:
    """Whiten each distinct vector once and join the result back to every row.

    The vectors may differ from those the model was fitted on, but must have the same
    dimensionality. Empty input yields empty output.
    """
    if groups.count and groups.dimensions != len(model.axes):
        raise ValueError(
            f"the model has {len(model.axes)} dimensions, not {groups.dimensions}"
        )
    hash_exprs = [f"{expr} AS {name}" for name, expr in _FINGERPRINT.items()]
    projected_df = map_batches(
        groups.distinct.selectExpr(
            "vector", _weight_expr(model.counts_copies), *hash_exprs
        ),
        _project,
        "hash_a bigint, hash_b bigint, weight bigint, whitened array<double>",
        centre=model.centre,
        matrix=model.axes / np.sqrt(model.variances),
    )
    distinct_df = materialize(projected_df, scratch)
    size_bytes = groups.count * (8 * len(model.variances) + _ROW_OVERHEAD_BYTES)
    keyed_df = groups.rows.selectExpr("*", *hash_exprs)
    joined_df = join_dimension(
        keyed_df, Sized(distinct_df.drop("weight"), size_bytes), list(_FINGERPRINT)
    )
    return WhitenedVectors(
        joined_df.drop(*_FINGERPRINT),
        distinct_df.selectExpr("whitened AS vector", "weight"),
    )


def _weight_expr(count_copies: bool) -> str:
    return f"{'copies' if count_copies else '1L'} AS weight"


def _compute_centre(weighted_df: DataFrame) -> Centroid:
    is_integral = isinstance(
        weighted_df.schema["vector"].dataType.elementType, IntegralType
    )
    exploded_df = weighted_df.selectExpr(
        "weight", "posexplode(vector) AS (dimension, entry)"
    )
    term = "CAST(entry AS decimal(19, 0)) * weight" if is_integral else "entry * weight"
    sums_df = aggregate(
        exploded_df, ["dimension"], weight="sum(weight)", total=f"sum({term})"
    )
    rows = sorted(sums_df.collect())
    scalar_type = int if is_integral else float
    return Centroid(
        rows[0].weight if rows else 0, tuple(scalar_type(row.total) for row in rows)
    )


def _compute_covariance(
    weighted_df: DataFrame, centre: Centroid, axes: np.ndarray | None = None
) -> np.ndarray:
    """Compute the weighted covariance, in the basis of ``axes`` if given.

    Each task emits a partial upper triangle, and Spark sums them.
    """
    covariance = np.zeros((len(centre.sums), len(centre.sums)))
    if centre.sums:
        schema = "cell bigint, product double"
        partials_df = map_batches(
            coalesce_for_sketching(weighted_df),
            _multiply,
            schema,
            centre=centre,
            axes=axes,
        )
        cells = (
            aggregate(partials_df, ["cell"], product="sum(product)")
            .toArrow()
            .sort_by("cell")
        )
        triu_idx = np.triu_indices_from(covariance)
        covariance[triu_idx] = covariance.T[triu_idx] = (
            cells["product"].to_numpy() / centre.weight
        )
    return covariance


def _refine_eigenpairs(
    rotated_cov: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Refine variances and axes using the covariance in the basis of the approximate ``axes``.

    In that basis each component has its own scale. The SVD runs on a square root of the matrix,
    which spans half as many orders of magnitude.
    """
    scales = np.sqrt(np.diag(rotated_cov))
    divisors = np.where(scales > 0, scales, 1)
    eigvals, eigvecs = np.linalg.eigh(rotated_cov / np.outer(divisors, divisors))
    rotation, singular_values, _ = np.linalg.svd(
        scales[:, None] * eigvecs * np.sqrt(eigvals.clip(0))
    )
    return singular_values**2, axes @ rotation


def _multiply(
    batches: Batches, centre: Centroid, axes: np.ndarray | None
) -> Iterator[Columns]:
    gram = np.zeros((len(centre.sums), len(centre.sums)))
    for batch in batches:
        centred = centre.subtracted_from(batch["vector"])
        if axes is not None:
            centred = centred @ axes
        gram += (centred.T * batch["weight"].to_numpy()) @ centred
    upper_triangle = gram[np.triu_indices_from(gram)]
    yield {"cell": np.arange(len(upper_triangle)), "product": upper_triangle}


def _project(
    batches: Batches, centre: Centroid, matrix: np.ndarray
) -> Iterator[Columns]:
    for batch in batches:
        whitened = centre.subtracted_from(batch["vector"]) @ matrix
        offsets = np.arange(len(batch) + 1) * matrix.shape[1]
        passthrough = {name: batch[name] for name in (*_FINGERPRINT, "weight")}
        yield passthrough | {
            "whitened": pa.ListArray.from_arrays(offsets, whitened.ravel())
        }
