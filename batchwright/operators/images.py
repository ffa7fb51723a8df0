"""Change data capture (CDC): before and after images of fact rows for downstream consumers.

An image is a full fact row with its match key, the ``src_file_date`` of its source batch, if any,
and the change type in ``image``. UPDATE_BEFORE and DELETE retract a row; INSERT and UPDATE_AFTER
add one. A commit can change a row once per batch, and ``is_final`` marks the row's state at the
end of the commit. Published images also include their ``commit_no``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from batchwright.functions.text import fold
from batchwright.operators.grouping import aggregate
from batchwright.plans.feed import Feed

IS_RETRACTION = "image IN ('UPDATE_BEFORE', 'DELETE')"


def net_changes(images: DataFrame, feed: Feed) -> DataFrame:
    """Collapse published images into the net ``before`` and ``after`` state of each fact row.

    A state is null if the row did not exist. ``src_file_date`` comes from the latest image.
    """
    row_expr = f"struct({', '.join(feed.fact.columns)})"
    sort_key = f"struct(commit_no, src_file_date, NOT {IS_RETRACTION})"
    return aggregate(
        images,
        [feed.match_key, *feed.key_columns],
        src_file_date=f"max_by(src_file_date, {sort_key})",
        before=f"min_by(IF({IS_RETRACTION}, {row_expr}, NULL), {sort_key})",
        after=f"max_by(IF({IS_RETRACTION}, NULL, {row_expr}), {sort_key})",
    )


def to_change_images(changes: DataFrame, feed: Feed) -> DataFrame:
    """Convert ``before`` and ``after`` states into change images, skipping unchanged rows."""
    image_structs = """named_struct('image', IF(after IS NULL, 'DELETE', 'UPDATE_BEFORE'), 'state', before),
              named_struct('image', IF(before IS NULL, 'INSERT', 'UPDATE_AFTER'), 'state', after)"""
    images_expr = (
        f"inline(filter(array({image_structs}), one -> one.state IS NOT NULL))"
    )
    return (
        changes.filter("NOT before <=> after")
        .selectExpr("src_file_date", images_expr)
        .selectExpr(
            f"{fold('state.' + feed.key.target)} AS {feed.match_key}",
            "src_file_date",
            "image",
            f"NOT {IS_RETRACTION} AS is_final",
            "state.*",
        )
    )


def build_update_images(
    fact_df: DataFrame, updates: Mapping[str, str], feed: Feed
) -> DataFrame:
    """Build change images for column ``updates`` to existing fact rows, outside any batch."""
    columns = feed.fact.columns
    changes = fact_df.selectExpr(
        "date(NULL) AS src_file_date",
        f"struct({', '.join(columns)}) AS before",
        f"struct({', '.join(f'{updates.get(c, c)} AS {c}' for c in columns)}) AS after",
    )
    return to_change_images(changes, feed)
