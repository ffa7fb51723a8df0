"""Test the operators that spread hot keys and long graph chains across tasks against brute force."""

from itertools import combinations, product
from random import Random

import pytest

from batchwright.operators.components import label_groups
from batchwright.operators.joins import _find_hot_keys, join_dimension, measure_size
from batchwright.operators.near_names import group_near_names, find_nearest_names
from batchwright.operators.ordered import (
    group_sum,
    last_before,
    with_running_aggregates,
    sum_before,
)
from batchwright.sources.inline import create_literal_df
from tests.support.row_model import find_connected_components, edit_distance


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


def test_large_dimension_join_spreads_hot_key_across_partitions(spark, as_if_large):
    fact_df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "CASE WHEN id % 10 < 7 THEN 1 WHEN id % 10 < 9 THEN NULL ELSE id END AS key"
    )
    dimension = measure_size(spark.range(4000).selectExpr("id AS key", "-id AS value"))
    joined_df = join_dimension(fact_df, dimension, ["key"])
    assert (
        joined_df.count()
        == joined_df.filter("value <=> IF(key < 4000, -key, NULL)").count()
        == 8000
    )
    assert get_max_partition_share(joined_df) < 0.5


def test_join_salts_only_hot_keys_in_proportion_to_row_count(spark, configure):
    configure("spark.sql.shuffle.partitions", "2000")
    key_expr = "IF(id < 400000, id % 2000, id)"
    hot_keys = _find_hot_keys(
        spark.range(0, 500_000, numPartitions=4).selectExpr(f"{key_expr} AS _key_hash")
    )
    assert sorted(key["_key_hash"] for key in hot_keys) == list(range(2000))
    assert {key["_pieces"] for key in hot_keys} == {4}


def test_join_stays_balanced_with_many_uniformly_distributed_keys(spark, as_if_large):
    fact_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "id", "id % 2000 AS key"
    )
    dimension = measure_size(spark.range(2000).selectExpr("id AS key", "-id AS value"))
    assert (
        get_max_partition_share(join_dimension(fact_df, dimension, ["key"], "inner"))
        < 1.3 / 8
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_window_functions(spark, as_if_large, descending):
    df = spark.range(3000).selectExpr(
        "id",
        "IF(id % 10 < 8, NULL, id % 7) AS grp",
        "id % 3 AS time",
        "IF(id % 997 < 2, id, NULL) AS rare",
    )
    actual_df = with_running_aggregates(
        df,
        ["grp"],
        ["time", "id"],
        descending=descending,
        earlier=sum_before("rare"),
        total=group_sum("time"),
        nearest=last_before("rare"),
    )
    order = "time DESC, id DESC" if descending else "time, id"
    window = f"(PARTITION BY grp ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(rare) OVER {window}, 0)",
        "sum(time) OVER (PARTITION BY grp)",
        f"last(rare, true) OVER {window}",
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    rng = Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(200, 400)),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(100)]
    edges_df = create_literal_df(
        spark, ({"x": x, "y": y} for x, y in edges), "x bigint, y bigint"
    )
    labelled_df = label_groups(spark.range(600), "id", edges_df, preference="-id")
    components = find_connected_components(range(600), edges)
    assert sorted(labelled_df.collect()) == [
        (n, max(c), len(c)) for n, c in components.items()
    ]


def texts(spark, names):
    rows = ({"scope": 0, "text": text, "rank": rank} for rank, text in enumerate(names))
    return create_literal_df(spark, rows, "scope int, text string, rank bigint")


def generate_similar_names(rng):
    """Generate near-duplicate short words and long synthetic URLs differing mainly by a number."""
    words = [
        "".join(word) for size in range(1, 5) for word in product("aé😀", repeat=size)
    ]
    urls = [f"jobs.example/{rng.randrange(400)}/{'x' * 30}" for _ in range(120)]
    for url in urls[:40]:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(url) + 1)
            url = (
                url[:pos] + rng.choice(["", "ü", "7"]) + url[pos + rng.randint(0, 1) :]
            )
        urls.append(url)
    names = sorted({*rng.sample(words, 40), *urls})
    rng.shuffle(names)
    return names


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_nearest_names_are_independent_of_block_size(spark, block_rows):
    names = generate_similar_names(Random(2))
    probes, known = names[::2], names[1::2]
    matches_df = find_nearest_names(
        texts(spark, probes + known[:9]), texts(spark, known), 2, block_rows
    )
    nearest = [
        (
            0,
            probe,
            *min((edit_distance(probe, name), i, name) for i, name in enumerate(known)),
        )
        for probe in sorted(probes)
    ]
    assert sorted(matches_df.collect()) == [row for row in nearest if row[2] <= 2]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_matches_long_names_with_typos_at_any_position(spark, max_edits):
    rng = Random(4)
    name = "".join(rng.choices("aé", k=160))
    probes = set()
    for _ in range(150):
        probe = name
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice([0, 1, 20, 80, 140, len(probe) - 1, len(probe)])
            probe = (
                probe[:pos]
                + rng.choice(["", "a", "😀"])
                + probe[pos + rng.randint(0, 1) :]
            )
        probes.add(probe)
    matches = find_nearest_names(
        texts(spark, probes), texts(spark, [name]), max_edits
    ).collect()
    distances = {(probe, edit_distance(probe, name)) for probe in probes}
    expected = {pair for pair in distances if 0 < pair[1] <= max_edits}
    assert {(row.probe, row.distance) for row in matches} == expected


def test_fuzzy_matching_scales_to_very_long_names(spark):
    name = "abcdefghij" * 5000
    probes_df = texts(
        spark, [f"x{name}y", name[1:], f"x{name[:25_000]}{name[25_001:]}y"]
    )
    matches_df = find_nearest_names(probes_df, texts(spark, [name]), 2).selectExpr(
        "length(probe)", "distance"
    )
    assert set(matches_df.collect()) == {(50_002, 2), (49_999, 1)}


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_similar_name_groups_are_independent_of_block_size(spark, block_rows):
    names = generate_similar_names(Random(3))
    groups_df = group_near_names(
        texts(spark, names).select("text"), "text", "text", block_rows
    )
    edges = [(a, b) for a, b in combinations(names, 2) if edit_distance(a, b) == 1]
    components = find_connected_components(names, edges)
    assert sorted(groups_df.collect()) == sorted(
        (n, min(c), len(c)) for n, c in components.items()
    )
