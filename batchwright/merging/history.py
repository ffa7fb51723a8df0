"""Reconstruct history from retained extracts, since the merge overwrites previous values."""

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import literal, stack
from batchwright.functions.text import fold, is_filled
from batchwright.operators.components import label_groups
from batchwright.operators.conform import (
    conform,
    filter_valid_rows,
    get_latest_valid_rows,
    replace_columns,
)
from batchwright.operators.control import batch_sizes
from batchwright.operators.grouping import aggregate, get_latest_rows
from batchwright.operators.joins import Sized, join_dimension, store_sized
from batchwright.operators.versions import changed_versions, batch_window_clause
from batchwright.plans.feed import ARRIVAL_ORDER, BATCH_DATE, Feed, Field


def build_version_history(extract: DataFrame, feed: Feed) -> DataFrame:
    """Build SCD Type 2 history: one row per change to a key, valid from its batch to the next change.

    Categories appear as normalized names. A key's absence from a batch does not close its version.
    """
    latest = get_latest_valid_rows(conform(extract, feed), feed, per_batch=True)
    versions = changed_versions(
        latest, feed.match_key, feed.conformed_types
    ).selectExpr(
        feed.match_key,
        "version",
        f"{BATCH_DATE} AS valid_from",
        "valid_to",
        "row_id",
        *feed.conformed_types,
    )
    name_cols = [category.conformed for category in feed.categories]
    return replace_columns(
        versions, {column: f"upper({column})" for column in name_cols}
    )


def state_counts(extract: DataFrame, feed: Feed, field: Field) -> DataFrame:
    """Count keys in, entering and leaving each ``state`` (normalized field value) per batch date.

    A key's state carries forward through batches that omit it. Counts are cumulative sums of state
    transitions, which avoids expanding each key to one row per date.
    """
    states = filter_valid_rows(conform(extract, feed), feed).selectExpr(
        feed.match_key, *ARRIVAL_ORDER, f"{fold(field.conformed)} AS new_state"
    )
    transitions = (
        get_latest_rows(states, [feed.match_key, BATCH_DATE], ARRIVAL_ORDER)
        .selectExpr(
            "*", f"lag(new_state) {batch_window_clause(feed.match_key)} AS old_state"
        )
        .filter("NOT old_state <=> new_state")
        .selectExpr(
            BATCH_DATE,
            stack(["state", "step"], [("new_state", "1"), ("old_state", "-1")]),
        )
        .filter("state IS NOT NULL")
    )
    totals = aggregate(transitions, [BATCH_DATE, "state", "step"], keys="count(*)")
    dates_expr = (
        f"CAST(array({', '.join(map(literal, batch_sizes(extract)))}) AS array<date>)"
    )
    counts = aggregate(
        totals.selectExpr("*", f"explode({dates_expr}) AS as_of").filter(
            f"as_of >= {BATCH_DATE}"
        ),
        ["as_of", "state"],
        standing="sum(step * keys)",
        entered=f"sum(IF(as_of = {BATCH_DATE} AND step > 0, keys, 0))",
        departed=f"sum(IF(as_of = {BATCH_DATE} AND step < 0, keys, 0))",
    )
    return counts.filter("standing > 0 OR departed > 0")


def group_linked_ids(extract: DataFrame, feed: Feed, field: Field) -> DataFrame:
    """Find connected components of a field's normalized values (``id``), linked by shared keys.

    A key's ids are linked to its smallest id rather than pairwise, keeping the edge count linear.
    """
    key_ids = extract.filter(is_filled(field.source)).selectExpr(
        f"{feed.match_value} AS owner", f"{fold(field.value)} AS id"
    )
    pairs = store_sized(key_ids.distinct())
    key_stats = aggregate(
        pairs.rows.filter("owner != ''"), ["owner"], anchor="min(id)", ids="count(*)"
    )
    anchors = Sized(key_stats.filter("ids > 1"), pairs.size)
    edges = join_dimension(pairs.rows, anchors, ["owner"], "inner").selectExpr(
        "id", "anchor"
    )
    return label_groups(
        pairs.rows.selectExpr("id").distinct(), "id", edges, preference="id"
    )
