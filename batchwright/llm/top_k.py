"""Query batching and top-k selection, both within a task and across tasks.

Both levels sort by score descending, then id ascending. This is a total order, so the result does
not depend on how the candidates are partitioned or ordered.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from batchwright.llm.arrays import concat_ranges, find_run_starts
from batchwright.operators.grouping import aggregate
from batchwright.operators.ordered import with_running_aggregates, sum_before
from batchwright.sources.scratch import Scratch


class TopKCandidates:
    """The running top-k candidates for a set of queries indexed from 0.

    ``floors`` holds each query's score threshold. A candidate below it cannot enter the top k, but
    one that ties it can if its id is smaller. With ``distinct``, candidates are deduplicated.
    """

    def __init__(self, thresholds: np.ndarray, k: int, distinct: bool = False):
        self.floors = thresholds
        self._k = k
        self._distinct = distinct
        self.queries = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, thresholds.dtype)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(queries):
            return
        queries = np.append(self.queries, queries)
        ids = np.append(self.ids, ids)
        scores = np.append(self.scores, scores)
        order = np.lexsort((ids, -scores, queries))
        if self._distinct:
            order = order[find_run_starts(queries[order], ids[order])]
        starts = find_run_starts(queries[order])
        counts = np.minimum(np.diff(starts, append=len(order)), self._k)
        top_idx = order[concat_ranges(starts, counts)]
        kth_idx = order[starts[counts == self._k] + self._k - 1]
        self.floors[queries[kth_idx]] = np.maximum(
            self.floors[queries[kth_idx]], scores[kth_idx]
        )
        self.queries, self.ids, self.scores = (
            queries[top_idx],
            ids[top_idx],
            scores[top_idx],
        )


def iter_query_blocks(
    queries: DataFrame, size_expr: str, max_size: int
) -> Iterator[pa.Table]:
    """Yield deduplicated rows in one or more blocks, never splitting an id (the first column).

    The sum of ``size_expr`` over a block is at most ``max_size`` plus the size of one query.
    """
    id_column = queries.columns[0]
    with Scratch(queries.sparkSession, "queries") as scratch:
        distinct_df = scratch.store(queries.distinct())
        sizes_df = aggregate(
            distinct_df, [id_column], size=f"sum({size_expr})"
        ).selectExpr("*", "true AS together")
        offsets_df = with_running_aggregates(
            sizes_df,
            ["together"],
            [id_column],
            scratch=scratch,
            before=sum_before("size"),
        )
        block_ids_df = offsets_df.selectExpr(
            id_column, f"before DIV {max_size} AS block"
        )
        assigned_df = scratch.store(distinct_df.join(block_ids_df, id_column))
        for (block_id,) in sorted(assigned_df.select("block").distinct().collect()) or [
            (0,)
        ]:
            yield assigned_df.filter(f"block = {block_id}").toArrow()


def merge_top_k(local_top_k: DataFrame, k: int, distinct: bool = False) -> DataFrame:
    """Merge per-task (query, candidate, score) rows into each query's top ``k``, ranked from 1."""
    query_col, candidate_col, score_col = local_top_k.columns
    rank_expr = f"row_number() OVER (PARTITION BY {query_col} ORDER BY {score_col} DESC, {candidate_col}) AS rank"
    candidates_df = local_top_k.distinct() if distinct else local_top_k
    return candidates_df.selectExpr(
        query_col, rank_expr, candidate_col, score_col
    ).filter(f"rank <= {k}")
