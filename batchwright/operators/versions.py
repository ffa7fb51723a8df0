"""Change detection and row versioning across batches.

Inputs have one row per key and batch, so window partitions are bounded by the number of batches.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.functions.comparison import row_differs, value_differs
from batchwright.functions.sql_text import isolate_codegen, concat_matching_names, stack
from batchwright.plans.feed import BATCH_DATE, Feed


def changed_versions(
    df: DataFrame, key: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Return each key's first row and every row where a column in ``column_types`` changed.

    Adds ``version``, starting at 1, and ``valid_to``, the batch date of the key's next version.
    """
    key_window = batch_window_clause(key)
    lagged_df = df.selectExpr(
        "*", f"lag(struct({', '.join(column_types)})) {key_window} AS _previous"
    )
    is_changed = f"_previous IS NULL OR {row_differs(column_types, '_previous.')}"
    return lagged_df.filter(isolate_codegen(is_changed)).selectExpr(
        "* EXCEPT (_previous)",
        f"row_number() {key_window} AS version",
        f"lead({BATCH_DATE}) {key_window} AS valid_to",
    )


def diff_batches(
    conformed_df: DataFrame, calendar_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the keys ADDED, DROPPED or CHANGED in each batch relative to the previous batch."""
    key = feed.match_key
    key_window = batch_window_clause(feed.match_key)
    windowed_df = conformed_df.selectExpr(
        "*",
        f"lag(struct({BATCH_DATE}, {', '.join(feed.conformed_types)})) {key_window} AS _previous",
        f"lead({BATCH_DATE}) {key_window} AS next_listed",
    )
    change_conditions = {
        f.source: value_differs(
            f.conformed, f"_previous.{f.conformed}", f.rule.data_type
        )
        for f in feed.attributes
    }
    compared_df = windowed_df.selectExpr(
        key,
        BATCH_DATE,
        f"_previous.{BATCH_DATE} AS last_listed",
        "next_listed",
        f"{concat_matching_names(change_conditions)} AS differences",
    ).join(F.broadcast(calendar_df), BATCH_DATE)

    is_added = "NOT last_listed <=> previous_date"
    is_changed = "last_listed = previous_date AND differences IS NOT NULL"
    is_dropped = "NOT next_listed <=> next_date"
    events = [
        (f"IF({is_added}, {BATCH_DATE}, NULL)", "'ADDED'", "NULL"),
        (f"IF({is_changed}, {BATCH_DATE}, NULL)", "'CHANGED'", "differences"),
        (f"IF({is_dropped}, next_date, NULL)", "'DROPPED'", "NULL"),
    ]
    return (
        compared_df.selectExpr(
            key, stack(["changed_in", "change_type", "changed_columns"], events)
        )
        .filter("changed_in IS NOT NULL")
        .selectExpr(
            f"changed_in AS {BATCH_DATE}", key, "change_type", "changed_columns"
        )
    )


def batch_window_clause(key: str) -> str:
    """Build a window clause partitioned by ``key`` and ordered by ascending batch date."""
    return f"OVER (PARTITION BY {key} ORDER BY {BATCH_DATE})"
