"""Chosen Path bucketing to generate candidates for a set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set
is represented by a fixed-length MinHash signature. A bucket samples 1 / threshold signature
positions on average and partitions its sets by the token at each position. A pair at the threshold
therefore collides in one child bucket on average, while less similar pairs are quickly separated.
Independent runs are added until such a pair shares a leaf with the target probability, and all
runs are processed together.
"""

from functools import reduce
from itertools import count
from math import ceil, comb, log

import numpy as np
from pyspark.sql import DataFrame

from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.sources.scratch import Scratch

NUM_MINHASHES = 128

# The maximum depth assumes that each split shrinks a bucket by at least this factor.
_MIN_SHRINK_FACTOR = 4

# Maximum number of sets and shingles per block when comparing the sets in a leaf.
_BLOCK_SETS = 256
_BLOCK_SHINGLES = 250_000


def shared_token_pmf(similarity: float) -> np.ndarray:
    """Return the binomial PMF of the number of MinHash tokens two sets share at this similarity."""
    matches = np.arange(NUM_MINHASHES + 1)
    coefficients = np.array([float(comb(NUM_MINHASHES, n)) for n in matches])
    return (
        coefficients
        * similarity**matches
        * (1 - similarity) ** (NUM_MINHASHES - matches)
    )


def min_runs_for_recall(threshold: float, depth: int, recall: float) -> int:
    """Return the fewest runs that achieve ``recall`` at the threshold after ``depth`` splits."""
    match_rate = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
    splits, extra_split_prob = divmod(1 / threshold, 1)
    survival_prob = np.ones(NUM_MINHASHES + 1)
    for _ in range(depth):
        miss_prob = 1 - match_rate * survival_prob
        survival_prob = 1 - miss_prob**splits * (
            1 - extra_split_prob + extra_split_prob * miss_prob
        )
    pmf = shared_token_pmf(threshold)
    if pmf[0] >= 1 - recall:
        raise ValueError(
            f"a recall of {recall} cannot be reached at a threshold of {threshold}"
        )
    return next(
        runs for runs in count(1) if pmf @ (1 - survival_prob) ** runs <= 1 - recall
    )


def assign_leaf_buckets(
    sets: DataFrame,
    threshold: float,
    recall: float,
    leaf_sets: int,
    seed: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``leaves`` as (bucket, block count) pairs for each ``set_id`` that shares a leaf.

    ``sets`` must be materialized and have ``set_id``, ``size`` and ``tokens``. A bucket becomes a
    leaf when it has at most ``leaf_sets`` members, reaches the maximum depth, or is so homogeneous
    that splitting it would create more candidate pairs than it prunes. Large leaves are divided
    into blocks and never truncated.
    """
    num_sets = sets.count()
    max_depth = max(1, ceil(log(max(num_sets / leaf_sets, 1), _MIN_SHRINK_FACTOR)))
    runs = min_runs_for_recall(threshold, max_depth, recall)
    root = f"struct(xxhash64({seed}L, run) AS bucket, {num_sets}L AS members)"
    roots = f"transform(sequence(1, {runs}), run -> {root}) AS crowded"
    frontier = _split_buckets(sets.selectExpr("*", roots), threshold)

    leaves = []
    for level in range(1, max_depth + 1):
        members = frontier.selectExpr("set_id", "size", "inline(children)")
        bucket_stats = aggregate(
            members,
            ["bucket"],
            members="count(*)",
            shingles="sum(size)",
            parent="max(parent)",
        )
        is_homogeneous = f"pow(members / parent, 2) >= {threshold}"
        buckets = bucket_stats.filter("members > 1").selectExpr(
            "bucket",
            "members",
            f"members <= {leaf_sets} OR {is_homogeneous} OR {level} = {max_depth} AS is_leaf",
            f"ceil(greatest(members / {_BLOCK_SETS}, shingles / {_BLOCK_SHINGLES})) AS blocks",
        )
        lookup = store_sized(buckets, scratch)
        assigned = join_dimension(
            members.select("set_id", "bucket"), lookup, ["bucket"], "inner"
        )
        leaves.append(assigned.filter("is_leaf"))
        if lookup.rows.filter("NOT is_leaf").isEmpty():
            break
        to_split = aggregate(
            assigned.filter("NOT is_leaf"),
            ["set_id"],
            crowded="collect_list(struct(bucket, members))",
        )
        frontier = scratch.store(
            _split_buckets(frontier.join(to_split, "set_id"), threshold)
        )
    leaf = "struct(bucket, least(blocks, members) AS blocks)"
    return aggregate(
        reduce(DataFrame.union, leaves), ["set_id"], leaves=f"collect_list({leaf})"
    )


def _split_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Split each set's ``crowded`` buckets into ``children``, using the bucket id as the seed."""
    splits = f"int({1 / threshold}D + pmod(xxhash64(old.bucket), 1048576) / 1048576)"
    token = f"tokens[int(pmod(xxhash64(old.bucket, split), {NUM_MINHASHES}))]"
    child = (
        f"struct(xxhash64(old.bucket, split, {token}) AS bucket, old.members AS parent)"
    )
    children = (
        f"transform(crowded, old -> transform(sequence(1, {splits}), split -> {child}))"
    )
    return sets.selectExpr(
        "set_id", "size", "tokens", f"flatten({children}) AS children"
    )
