"""Data quality reports for lookup tables and incoming names."""

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import literal, stack
from batchwright.lookups.growth import extract_category_names
from batchwright.lookups.members import NAME_KEY, Members
from batchwright.operators.control import (
    batch_states,
    batch_totals,
    filter_fact_control,
)
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension
from batchwright.operators.near_names import group_near_names, find_nearest_names
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.sources.scratch import materialize


def names_per_batch(names_df: DataFrame, members: Members) -> DataFrame:
    """Return each batch's normalized names, their spellings and whether they are in the lookup."""
    batch_names_df = aggregate(
        names_df,
        ["lookup", BATCH_DATE, "name_key"],
        row_count="sum(row_count)",
        spellings="count(DISTINCT spelling)",
        smallest_spelling="min(spelling)",
    )
    return batch_names_df.join(members.ids, NAME_KEY, "left").selectExpr(
        *batch_names_df.columns, "member_id IS NOT NULL AS is_known"
    )


def find_lagging_loads(
    extract_df: DataFrame, control_df: DataFrame, members: Members, feed: Feed
) -> DataFrame:
    """Return batches loaded into the fact table but pending for a lookup, with unmatched counts.

    Rows with a name counted in ``unseen_names`` were, or would be, stored with a null id.
    """
    lagging_df = (
        batch_states(batch_totals(extract_df), control_df, feed)
        .filter(
            f"reason IS NOT NULL AND target_tbl_name != {literal(feed.fact.control_name)}"
        )
        .join(filter_fact_control(control_df, feed), "src_file_date", "left_semi")
        .selectExpr(
            "lower(target_tbl_name) AS lookup",
            f"src_file_date AS {BATCH_DATE}",
            "reason",
        )
    )
    unmatched_counts_df = aggregate(
        extract_category_names(extract_df, members.categories).join(
            members.ids, NAME_KEY, "left_anti"
        ),
        ["lookup", BATCH_DATE],
        unseen_names="count(DISTINCT name_key)",
        unseen_rows="sum(row_count)",
    )
    return lagging_df.join(unmatched_counts_df, ["lookup", BATCH_DATE], "left").fillna(
        0
    )


def find_duplicate_members(members: Members) -> DataFrame:
    """Return each duplicate's lookup, member_id and ``survivor_id`` (lowest id with that name)."""
    name_counts_df = aggregate(
        members.rows, NAME_KEY, survivor_id="min(member_id)", holders="count(*)"
    )
    duplicate_names = members.sized(name_counts_df.filter("holders > 1"))
    return (
        join_dimension(members.rows, duplicate_names, NAME_KEY, "inner")
        .filter("member_id != survivor_id")
        .selectExpr("lookup", "member_id", "survivor_id")
    )


def member_usage(fact_df: DataFrame, members: Members) -> DataFrame:
    """Return the ``fact_rows`` count and state of each id in a lookup or the fact table.

    The state is DANGLING if the id has no lookup row, otherwise TWIN (duplicate), UNUSED or USED.
    """
    join_keys = ["lookup", "member_id"]
    fact_ids_df = fact_df.selectExpr(
        stack(join_keys, [(literal(c.lookup), c.target) for c in members.categories])
    )
    usage_df = aggregate(
        fact_ids_df.filter("member_id IS NOT NULL"), join_keys, fact_rows="count(*)"
    )
    state_expr = """CASE WHEN member_name IS NULL THEN 'DANGLING'
                    WHEN survivor_id IS NOT NULL THEN 'TWIN'
                    WHEN fact_rows IS NULL THEN 'UNUSED'
                    ELSE 'USED' END"""
    return (
        members.rows.join(find_duplicate_members(members), join_keys, "left")
        .join(usage_df, join_keys, "full")
        .selectExpr(
            *join_keys,
            "member_name",
            "coalesce(fact_rows, 0) AS fact_rows",
            f"{state_expr} AS state",
        )
    )


def suggest_members(
    names_df: DataFrame, members: Members, max_edits: int = 2
) -> DataFrame:
    """Suggest the nearest member within ``max_edits`` per unmatched name; lowest id breaks ties."""
    totals_df = aggregate(names_df, NAME_KEY, row_count="sum(row_count)")
    joined_df = materialize(totals_df.join(members.ids, NAME_KEY, "full"))
    unmatched_df = joined_df.filter("member_id IS NULL").drop("member_id")
    existing_df = joined_df.filter("member_id IS NOT NULL AND name_key != ''")
    nearest_df = find_nearest_names(
        unmatched_df.selectExpr("lookup AS scope", "name_key AS text"),
        existing_df.selectExpr(
            "lookup AS scope", "name_key AS text", "member_id AS rank"
        ),
        max_edits,
    ).selectExpr(
        "scope AS lookup", "probe AS name_key", "rank AS member_id", "distance"
    )
    return unmatched_df.join(nearest_df, NAME_KEY, "left")


def cluster_spellings(names_df: DataFrame, members: Members) -> DataFrame:
    """Cluster one lookup's names transitively by single edits; the most frequent is canonical."""
    member_names_df = members.rows.filter("name_key != ''").selectExpr(
        "name_key", "0L AS row_count"
    )
    counts_df = names_df.selectExpr("name_key", "row_count").union(member_names_df)
    totals_df = materialize(
        aggregate(counts_df, ["name_key"], row_count="sum(row_count)")
    )
    clusters_df = group_near_names(
        totals_df, "name_key", "struct(-row_count, name_key)"
    )
    return clusters_df.toDF("name_key", "row_count", "standard_name", "cluster_size")
