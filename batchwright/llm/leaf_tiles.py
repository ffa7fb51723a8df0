"""Partition the comparisons within leaf buckets into tiles, each a pair of bounded-size blocks.

A *member* is a shingle set within one of its leaves. Each tile builder returns one row per member
and ``tile`` it belongs to, with its ``side`` in that tile: 0 when a block is paired with itself.
"""

from pyspark.sql import DataFrame

from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.sources.scratch import Scratch

_SET_COLUMNS = ("set_id", "copies", "size", "sketch")
_BLOCK = "pmod(xxhash64(set_id), blocks)"


def explode_leaf_members(sets: DataFrame) -> DataFrame:
    """Explode each set's ``leaves`` into rows, listing its lower bucket ids in ``earlier``."""
    return sets.selectExpr(*_SET_COLUMNS, "leaves", "inline(leaves)").selectExpr(
        "* EXCEPT (leaves)", "filter(leaves.bucket, other -> other < bucket) AS earlier"
    )


def build_all_tiles(members: DataFrame) -> DataFrame:
    """Pair every block of a leaf with every other block and with itself."""
    return _build_tiles(members, _BLOCK, "sequence(0, blocks - 1)")


def build_spanning_tiles(members: DataFrame) -> DataFrame:
    """Arrange a leaf's blocks in a binary tree and pair each only with its parent and children."""
    adjacent_blocks = "array((block - 1) DIV 2, 2 * block + 1, 2 * block + 2)"
    return _build_tiles(
        members, _BLOCK, f"filter({adjacent_blocks}, other -> other < blocks)"
    )


def build_fringe_tiles(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Build tiles for all pairs in a leaf except those within its core (most common ``class_id``).

    The remaining members, the fringe, go into separate blocks. A leaf with no fringe has no tiles.
    """
    cluster_stats = aggregate(
        members, ["bucket", "blocks", "class_id"], sets="count(*)", shingles="sum(size)"
    )
    leaf_stats = aggregate(
        cluster_stats,
        ["bucket", "blocks"],
        core="max(struct(sets, shingles, class_id))",
        all_sets="sum(sets)",
        all_shingles="sum(shingles)",
    )
    core_share = "least(core.sets / all_sets, core.shingles / all_shingles)"
    leaves_with_fringe = leaf_stats.filter("core.sets < all_sets").selectExpr(
        "bucket",
        "core.class_id AS core_id",
        f"ceil(blocks * (1 - {core_share})) AS fringe",
    )
    return _build_tiles(
        join_dimension(
            members, store_sized(leaves_with_fringe, scratch), ["bucket"], "inner"
        ),
        f"IF(class_id = core_id, fringe + {_BLOCK}, pmod(xxhash64(set_id), fringe))",
        "sequence(0, fringe + IF(class_id = core_id, 0, blocks) - 1)",
    )


def _build_tiles(
    members: DataFrame, block_expr: str, paired_blocks_expr: str
) -> DataFrame:
    """Assign members to tiles, numbered consecutively per leaf to spread them across tasks."""
    max_block = "greatest(block, facing)"
    return (
        members.selectExpr("*", f"{block_expr} AS block")
        .selectExpr("*", f"explode({paired_blocks_expr}) AS facing")
        .selectExpr(
            *_SET_COLUMNS,
            "earlier",
            f"shiftright(bucket, 1) + {max_block} * ({max_block} + 1) DIV 2 + least(block, facing) AS tile",
            "int(sign(block - facing)) AS side",
        )
    )
