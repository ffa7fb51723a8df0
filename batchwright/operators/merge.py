"""Upsert typed rows into a fact table with a single join.

The *source* holds conformed rows with lookup IDs. The *target* holds the stored fact rows of the
feed's own source system. A merge *plan* joins the two and assigns each pair a ``merge_action``:
INSERT, UPDATE, or null for no change. Rows are never deleted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from batchwright.functions.comparison import (
    coalesce_to_default,
    row_differs,
    value_differs,
)
from batchwright.functions.sql_text import isolate_codegen, literal
from batchwright.functions.text import fold
from batchwright.operators.source_systems import HomeSource
from batchwright.operators.versions import changed_versions, batch_window_clause
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.plans.run import Run


@dataclass(frozen=True)
class MergePolicy:
    """Options that override the default merge behavior.

    null_safe: treat null as distinct from '', 0 and 1900-01-01 when detecting changes.
    keep_created: preserve the creation audit columns on update instead of overwriting them.
    recency: an attribute that an update must not decrease, so replays cannot restore stale data.
    """

    null_safe: bool = False
    keep_created: bool = False
    recency: str | None = None


DEFAULT_MERGE_POLICY = MergePolicy()


def with_match_key(target_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the match key to fact rows if it is missing. Rows bucketed by it already have it."""
    if feed.match_key in target_df.columns:
        return target_df
    return target_df.selectExpr("*", f"{fold(feed.key.target)} AS {feed.match_key}")


def join_on_match_key(
    source_df: DataFrame, target_df: DataFrame, feed: Feed, how: str
) -> DataFrame:
    """Join source and target on the match key, prefixing the target columns with ``stored_``."""
    prefixed_columns = (
        f"{c} AS stored_{c}" for c in target_df.columns if c != feed.match_key
    )
    keyed_df = with_match_key(target_df, feed).selectExpr(
        feed.match_key, *prefixed_columns
    )
    return source_df.join(keyed_df, feed.match_key, how)


def plan_merge(
    source_df: DataFrame,
    target_df: DataFrame,
    feed: Feed,
    policy: MergePolicy = DEFAULT_MERGE_POLICY,
    how: str = "left",
) -> DataFrame:
    """Plan the merge of a source with one row per key. ``how="full"`` adds target-only rows."""
    return join_on_match_key(source_df, target_df, feed, how).selectExpr(
        "*",
        f"{_merge_action_expr(feed, policy)} AS merge_action",
        f"{BATCH_DATE} AS first_batch",
        "1 AS version",
        "date(NULL) AS valid_to",
    )


def plan_replay(source_df: DataFrame, target_df: DataFrame, feed: Feed) -> DataFrame:
    """Plan the merge of a source with one row per key and batch, as if applied oldest first.

    After a default merge, the target row matches the source row. Only a key's first row therefore
    needs comparing with the target; a later row is an update if and only if it differs from the
    previous one. Any number of batches can thus be replayed with a single join to the fact table.
    """
    key = feed.key.target
    key_window = batch_window_clause(feed.match_key)
    versions_df = changed_versions(
        source_df, feed.match_key, feed.attribute_types
    ).selectExpr(
        f"* EXCEPT ({key})",
        f"first({key}) {key_window} AS {key}",
        f"first({BATCH_DATE}) {key_window} AS first_batch",
    )
    return join_on_match_key(versions_df, target_df, feed, "left").selectExpr(
        "*",
        f"IF(version > 1, 'UPDATE', {_merge_action_expr(feed, DEFAULT_MERGE_POLICY)}) AS merge_action",
    )


def plan_images(
    plan_df: DataFrame,
    feed: Feed,
    home_source: HomeSource,
    run: Run,
    policy: MergePolicy = DEFAULT_MERGE_POLICY,
) -> DataFrame:
    """Return a plan's CDC row images. An update sets every attribute but keeps the target's key.

    Each plan row yields up to three images: the before image of the target row when it is first
    updated, the after image of the row written, and that row's before image when a later batch
    updates it. A replay therefore does not need to look up adjacent rows.
    """
    key = feed.key.target
    insert_only = {key: key, "first_batch": "first_batch"}
    if policy.keep_created:
        insert_only |= run.create_stamp
    assignments = {
        **{column: column for column in feed.attribute_types},
        **run.stamp,
        "last_change_batch": BATCH_DATE,
        **{
            c: f"IF(stored_{key} IS NULL, {expr}, stored_{c})"
            for c, expr in insert_only.items()
        },
    }
    superseded_date = f"IF(merge_action = 'UPDATE', {BATCH_DATE}, valid_to)"
    after_image_type = "IF(merge_action = 'INSERT', 'INSERT', 'UPDATE_AFTER')"
    image_specs = [
        (
            "'UPDATE_BEFORE'",
            f"version = 1 AND stored_{key} IS NOT NULL",
            superseded_date,
            "true",
        ),
        (after_image_type, "merge_action IS NOT NULL", BATCH_DATE, "false"),
        ("'UPDATE_BEFORE'", "merge_action IS NOT NULL", "valid_to", "false"),
    ]
    image_structs = ", ".join(
        f"struct({image_type} AS image, IF({condition}, {batch_date}, NULL) AS src_file_date, {from_target} AS _stored)"
        for image_type, condition, batch_date, from_target in image_specs
    )
    images_expr = f"inline(filter(array({image_structs}), shot -> shot.src_file_date IS NOT NULL))"
    return plan_df.selectExpr("*", images_expr).selectExpr(
        feed.match_key,
        "src_file_date",
        "image",
        "image != 'UPDATE_BEFORE' AND valid_to IS NULL AS is_final",
        *home_source.columns,
        *(f"IF(_stored, stored_{c}, {expr}) AS {c}" for c, expr in assignments.items()),
    )


def change_feed(plan_df: DataFrame, feed: Feed, home_source: HomeSource) -> DataFrame:
    """Return the merge action and key, as spelled in the source, of each upserted row."""
    upserts_df = plan_df.filter("merge_action IS NOT NULL")
    # Including the match key lets distinct() reuse the join's partitioning.
    changes_df = upserts_df.selectExpr(
        feed.match_key, "merge_action", feed.key.target
    ).distinct()
    return changes_df.selectExpr("merge_action", feed.key.target, *home_source.columns)


def column_changes(source_df: DataFrame, target_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per target row and changed attribute, using a null-safe comparison.

    ``triggers_update`` is false for changes that the default comparison ignores.
    """
    change_exprs = [
        f"""IF({value_differs(column, f"stored_{column}", data_type, null_safe=True)},
               named_struct(
                   'column_name', {literal(column)},
                   'old_value', CAST(stored_{column} AS string),
                   'new_value', CAST({column} AS string),
                   'triggers_update', {value_differs(column, f"stored_{column}", data_type)}),
               NULL)""" for column, data_type in feed.attribute_types.items()
    ]
    key = feed.key.target
    changes_array = isolate_codegen(f"array({', '.join(change_exprs)})")
    return (
        join_on_match_key(source_df, target_df, feed, "inner")
        .selectExpr(f"stored_{key} AS {key}", f"{changes_array} AS changes")
        .selectExpr(key, "explode_outer(changes) AS change")
        .filter("change IS NOT NULL")
        .selectExpr(key, "change.*")
    )


def _merge_action_expr(feed: Feed, policy: MergePolicy) -> str:
    should_update = row_differs(feed.attribute_types, "stored_", policy.null_safe)
    if policy.recency:
        data_type = feed.attribute_types[policy.recency]
        source_recency = coalesce_to_default(policy.recency, data_type)
        should_update += f" AND {source_recency} >= {coalesce_to_default('stored_' + policy.recency, data_type)}"
    return f"""CASE WHEN {feed.key.target} IS NULL THEN NULL
                    WHEN stored_{feed.key.target} IS NULL THEN 'INSERT'
                    WHEN {isolate_codegen(should_update)} THEN 'UPDATE' END"""
