from collections import Counter, defaultdict
from itertools import combinations

import pytest

from batchwright.llm.leaf_tiles import (
    build_all_tiles,
    build_fringe_tiles,
    explode_leaf_members,
    build_spanning_tiles,
)
from batchwright.sources.scratch import Scratch


def make_single_leaf(spark, num_sets, num_blocks):
    leaves_expr = f"array(struct(7L AS bucket, {num_blocks}L AS blocks)) AS leaves"
    columns = (
        "id AS set_id",
        "1L AS copies",
        "10 + id AS size",
        "binary('') AS sketch",
        leaves_expr,
    )
    return explode_leaf_members(spark.range(num_sets).selectExpr(*columns))


def count_compared_pairs(tiles_df):
    rows_by_tile = defaultdict(list)
    for row in tiles_df.sort("set_id").collect():
        rows_by_tile[row.tile].append(row)
    pairs = (pair for rows in rows_by_tile.values() for pair in combinations(rows, 2))
    return Counter((a.set_id, b.set_id) for a, b in pairs if a.side == -b.side)


def test_all_tiles_compare_every_pair_once(spark):
    assert count_compared_pairs(
        build_all_tiles(make_single_leaf(spark, 60, 7))
    ) == Counter(combinations(range(60), 2))


def test_spanning_tiles_include_each_set_at_most_three_times_in_large_leaf(spark):
    tiles_df = build_spanning_tiles(make_single_leaf(spark, 100_000, 400))
    set_counts_df = tiles_df.groupBy("set_id").count()
    assert tuple(set_counts_df.selectExpr("count(*)", "max(count)").first()) == (
        100_000,
        3,
    )
    assert tiles_df.select("tile").distinct().count() == 400


@pytest.mark.parametrize("fringe", [0, 1, 25])
def test_fringe_tiles_compare_all_pairs_except_within_core(spark, fringe):
    members_df = make_single_leaf(spark, 60, 7).selectExpr(
        "*", f"least(set_id, {fringe}) AS class_id"
    )
    with Scratch(spark, "tiles") as scratch:
        actual = count_compared_pairs(build_fringe_tiles(members_df, scratch))
    assert actual == Counter(
        pair for pair in combinations(range(60), 2) if pair[0] < fringe
    )
