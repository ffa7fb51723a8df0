"""Group records by the connected components of a graph.

The algorithm is local contraction (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale
via Local Contractions", 2018): every node merges into the highest-ranked node within two hops,
until no edges remain. Ranks are hashes, so even a long path converges in O(log n) iterations.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import Sized, join_dimension, store_sized
from batchwright.sources.scratch import Scratch


def label_groups(
    nodes: DataFrame, key: str, edges: DataFrame, preference: str
) -> DataFrame:
    """Add ``representative`` and ``group_size`` to nodes with a unique ``key``.

    ``edges`` has two key columns. A group's representative is the key of its node with the lowest
    ``preference``. An isolated node forms a group of one.
    """
    components = connected_components(edges).renamed(key, "_group")
    labeled_df = nodes.join(components.rows, key, "left")
    groups = aggregate(
        labeled_df.filter("_group IS NOT NULL"),
        ["_group"],
        representative=f"min_by({key}, {preference})",
        group_size="count(*)",
    )
    # Join isolated nodes on their own key to avoid skew from null join keys.
    keyed_df = labeled_df.selectExpr(
        *nodes.columns, f"coalesce(_group, {key}) AS _group"
    )
    return join_dimension(
        keyed_df, Sized(groups, components.size), ["_group"]
    ).selectExpr(
        *nodes.columns,
        f"coalesce(representative, {key}) AS representative",
        "coalesce(group_size, 1) AS group_size",
    )


def connected_components(edges: DataFrame) -> Sized:
    """Return each connected ``node`` and its ``component``, identified by one of its nodes."""
    with Scratch(edges.sparkSession, "leaders") as scratch:
        contractions = _contract_graph(edges.toDF("a", "b"), scratch)
        labels = contractions.pop() if contractions else Sized(edges.limit(0), 0)
        for leaders in reversed(contractions):
            joined_df = join_dimension(
                leaders.rows, labels.renamed("leader", "top"), ["leader"]
            )
            labels = store_sized(
                joined_df.selectExpr("node", "coalesce(top, leader) AS top"), scratch
            )
        return store_sized(labels.rows.toDF("node", "component"))


def _contract_graph(input_edges: DataFrame, scratch: Scratch) -> list[Sized]:
    """Contract until no edges remain, returning each iteration's ``node`` to ``leader`` mapping.

    Each iteration's edges are deleted as soon as the next iteration's have been written.
    """
    next_edges = input_edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
    contractions: list[Sized] = []
    with ExitStack() as cleanup_stack:
        while True:
            edge_scratch = Scratch(input_edges.sparkSession, "edges")
            edges = store_sized(next_edges.filter("a != b").distinct(), edge_scratch)
            cleanup_stack.close()
            cleanup_stack.enter_context(edge_scratch)
            if not edges.size:
                return contractions
            leaders = store_sized(
                _choose_leaders(edges, seed=len(contractions)), scratch
            )
            contractions.append(leaders)
            relabeled_edges = join_dimension(
                edges.rows, leaders.renamed("a", "new_a"), ["a"]
            )
            relabeled_edges = join_dimension(
                relabeled_edges, leaders.renamed("b", "new_b"), ["b"]
            )
            next_edges = relabeled_edges.selectExpr("new_a AS a", "new_b AS b")


def _choose_leaders(edges: Sized, seed: int) -> DataFrame:
    def rank_expr(node: str) -> str:
        return f"struct(xxhash64({seed}, {node}) AS rank, {node} AS node)"

    one_hop_best = aggregate(
        edges.rows, ["a"], best=f"max(greatest({rank_expr('a')}, {rank_expr('b')}))"
    )
    neighbors = join_dimension(
        edges.rows, Sized(one_hop_best.toDF("b", "best"), edges.size), ["b"]
    )
    return aggregate(neighbors, ["a"], leader="max(best).node").toDF("node", "leader")
