"""Exact top-k maximum inner product search using columnar branch and bound.

Candidates are never shuffled; queries are sent to the tasks in blocks of bounded size. Each task
stores its candidates by dimension and accumulates a query's scores a few dimensions at a time,
largest query components first. The remaining dimensions can add at most the product of the two
residual norms. After each dimension block, candidates that cannot reach the query's k-th best
score are pruned and the rest are compacted (de Vries et al., "Efficient k-NN Search on
Vertically Decomposed Data", 2002). This threshold carries over across all candidates in a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from batchwright.llm.tasks import Batches, Columns, map_batches
from batchwright.llm.top_k import TopKCandidates, iter_query_blocks, merge_top_k
from batchwright.operators.partitions import coalesce_for_sketching
from batchwright.sources.scratch import Scratch

_DIMENSION_BLOCKS = 8

# Stripes start small and double in size, so the first few candidates seed the pruning thresholds.
_INITIAL_STRIPE_SIZE = 32

# Loosens the pruning bounds enough to absorb floating-point rounding error.
_TOLERANCE = 1e-6

# Sentinel for negative scores that underflow int64.
_UNDERFLOW_SCORE = 1 - 2**63
_OVERFLOW_MESSAGE = "a score among the best does not fit 64 bits"


@dataclass(frozen=True)
class Query:
    """A query vector with its dimensions split into ``blocks`` by descending magnitude.

    ``after`` holds the residual squared norm after each block, and ``length`` is the L2 norm.
    """

    vector: np.ndarray
    blocks: list[np.ndarray]
    after: np.ndarray
    length: float

    @classmethod
    def of(cls, vector: np.ndarray) -> "Query":
        squares = np.square(vector, dtype=np.float64)
        order = np.argsort(-squares, kind="stable")
        blocks = np.array_split(order, _DIMENSION_BLOCKS)
        suffix_sums = np.append(np.cumsum(squares[order[::-1]])[::-1], 0)
        return cls(
            vector,
            blocks,
            suffix_sums[np.cumsum(list(map(len, blocks)))],
            np.sqrt(suffix_sums[0]),
        )


class Stripe:
    """A batch of candidates stored as ``values[dimension, candidate]``, with squared norms."""

    def __init__(self, ids: np.ndarray, vectors: pa.ListArray):
        self.ids = ids
        lengths = vectors.value_lengths().to_numpy()
        components = vectors.flatten().to_numpy()
        self.exact = np.zeros((len(ids), lengths.max()), components.dtype)
        self.exact[np.arange(lengths.max()) < lengths[:, None]] = components
        self.values = self.exact.T.astype(np.float64, order="C")
        self.mass = np.square(self.values).sum(axis=0)
        self.lengths = np.sqrt(self.mass)

    def columns(self, dimensions: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        if len(candidates) == len(self.ids):
            return self.values[dimensions]
        return self.values.take(dimensions[:, None] * len(self.ids) + candidates)

    def survivors(
        self, query: Query, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the candidates that may reach ``threshold``."""
        active = np.arange(len(self.ids))
        scores = np.zeros(len(self.ids))
        residual_sq = self.mass
        cutoffs = threshold - _TOLERANCE * query.length * self.lengths
        for block, query_residual_sq in zip(query.blocks, query.after, strict=True):
            dimensions = block[block < len(self.values)]
            columns = self.columns(dimensions, active)
            scores += (columns * query.vector[dimensions, None]).sum(axis=0)
            residual_sq = residual_sq - np.einsum("dc,dc->c", columns, columns)
            keep = np.flatnonzero(
                scores + np.sqrt(query_residual_sq * np.abs(residual_sq)) >= cutoffs
            )
            active = active[keep]
            scores = scores[keep]
            residual_sq = residual_sq[keep]
            cutoffs = cutoffs[keep]
            if not len(active):
                break
        return active, scores


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    skip_own_id: bool = True,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending id, and a query with fewer than ``k`` candidates returns them all.
    Integer vectors produce exact integer scores and raise only if a returned score does not fit in
    64 bits; other vectors produce doubles. Candidates are scanned once per ``block_values`` query
    components, which also bounds the data sent to each task, and are never shuffled.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate rows count once. The result is empty if either input is
    empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = (
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    )
    score_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    valid_queries, valid_candidates = (
        df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).cast(f"array<{score_type}>").alias("vector"),
        ).filter(
            "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
        )
        for df in (queries, candidates)
    )
    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    scratch = Scratch(queries.sparkSession, "search")

    def search_block(block: pa.Table) -> DataFrame:
        task_kwargs = {"queries": block, "k": k, "skip_own_id": skip_own_id}
        local_top_k = map_batches(
            coalesce_for_sketching(valid_candidates),
            best_of_task,
            schema,
            **task_kwargs,
        )
        top_k = merge_top_k(local_top_k, k, distinct=True)
        if score_type == "bigint":
            checked_score = f"IF(score = {_UNDERFLOW_SCORE}, raise_error('{_OVERFLOW_MESSAGE}'), score)"
            top_k = top_k.withColumn("score", F.expr(checked_score))
        return scratch.store(top_k)

    blocks = iter_query_blocks(
        valid_queries, f"size(vector) + {_DIMENSION_BLOCKS}", block_values
    )
    return reduce(DataFrame.union, map(search_block, blocks))


def best_of_task(
    batches: Batches, queries: pa.Table, k: int, skip_own_id: bool
) -> Iterator[Columns]:
    """Yield each query's top ``k`` within one task. Both inputs have ``id`` and ``vector``."""
    query_ids, first_rows = np.unique(queries["id"].to_numpy(), return_index=True)
    prepared_queries = [
        Query.of(queries["vector"][row].values.to_numpy()) for row in first_rows
    ]
    is_integral = pa.types.is_integer(queries["vector"].type.value_type)
    top_k = TopKCandidates(
        np.full(len(query_ids), _UNDERFLOW_SCORE if is_integral else -np.inf),
        k,
        distinct=True,
    )
    for stripe in _iter_stripes(batches) if prepared_queries else ():
        matches = []
        for query_idx, (query, threshold) in enumerate(
            zip(prepared_queries, top_k.floors, strict=True)
        ):
            active, scores = stripe.survivors(
                query, -np.inf if threshold == _UNDERFLOW_SCORE else threshold
            )
            if skip_own_id:
                is_not_self = stripe.ids[active] != query_ids[query_idx]
                active = active[is_not_self]
                scores = scores[is_not_self]
            if is_integral:
                scores = _compute_exact_scores(query, stripe, active, scores)
            top_idx = np.argsort(-scores, kind="stable")[:k]
            matches.append(
                (
                    np.full(len(top_idx), query_idx),
                    stripe.ids[active[top_idx]],
                    scores[top_idx],
                )
            )
        top_k.offer(*map(np.concatenate, zip(*matches, strict=True)))
    yield {
        "query_id": query_ids[top_k.queries],
        "vec_id": top_k.ids,
        "score": top_k.scores,
    }


def _iter_stripes(batches: Batches) -> Iterator[Stripe]:
    """Yield id-sorted stripes, bucketed by vector length so padding at most doubles their size."""
    num_seen = 0
    for batch in batches:
        ids, first_rows = np.unique(batch["id"].to_numpy(), return_index=True)
        _, length_buckets = np.frexp(
            batch["vector"].value_lengths().to_numpy()[first_rows]
        )
        for bucket in np.unique(length_buckets):
            pending = np.flatnonzero(length_buckets == bucket)
            while len(pending):
                selected, pending = np.split(pending, [num_seen + _INITIAL_STRIPE_SIZE])
                num_seen += len(selected)
                yield Stripe(ids[selected], batch["vector"].take(first_rows[selected]))


def _compute_exact_scores(
    query: Query, stripe: Stripe, active: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return exact int64 scores, recomputing with Python integers if doubles may lose precision."""
    if query.length * stripe.lengths[active].max(initial=0) < 2**52:
        return scores.astype(np.int64)
    num_dims = min(len(query.vector), len(stripe.values))
    exact_scores = stripe.exact[active, :num_dims].astype(object) @ query.vector[
        :num_dims
    ].astype(object)
    if exact_scores.max() >= 2**63:
        raise OverflowError(_OVERFLOW_MESSAGE)
    return np.maximum(exact_scores, _UNDERFLOW_SCORE).astype(np.int64)
