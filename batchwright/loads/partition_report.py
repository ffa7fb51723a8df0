"""Load a backlog one batch at a time and report what each load wrote to each partition."""

from pyspark.sql import DataFrame

from batchwright.loads.fact_load import load_tolerantly
from batchwright.loads.job import LoadJob
from batchwright.merging.change_feed import get_last_commit, read_images
from batchwright.operators.grouping import aggregate
from batchwright.operators.images import IS_RETRACTION
from batchwright.plans.feed import Feed
from batchwright.sources.inline import create_literal_df
from batchwright.sources.segments import ROW_FOLDER_EXPR, get_short_folder_name

_CHANGE_TYPES = ("inserted", "updated", "moved_in", "moved_out")


def report_partition_changes(job: LoadJob, amount_col: str) -> DataFrame:
    """Load pending batches in tolerant mode and report the changes to each partition.

    The fact table must already be partitioned into segments. Returns one row per batch, source
    system and ``month`` that has rows before or after that batch, counting the rows ``inserted``,
    ``updated`` in place, ``moved_in`` and ``moved_out``. The stored files provide ``rows_after``,
    ``total`` (the sum of ``amount_col``) and the ``rows_written`` by that load.
    """
    warehouse, feed = job.warehouse, job.feed
    start_commit, discovered, folder_states = (
        get_last_commit(warehouse, feed),
        job.find_batches(),
        [],
    )
    for batch in discovered.pending_for_fact:
        folders_before = set(warehouse.folders_of(feed.fact))
        load_tolerantly(job, [batch], discovered)
        folder_states += [
            (batch, f, f not in folders_before) for f in warehouse.folders_of(feed.fact)
        ]

    folder_states_df = create_literal_df(
        warehouse.spark,
        (
            {
                "src_file_date": batch.src_file_date,
                "folder": get_short_folder_name(folder),
                "is_new": is_new,
            }
            for batch, folder, is_new in folder_states
        ),
        "src_file_date date, folder string, is_new boolean",
    )
    # Scan each folder once, even if it stays unchanged across several loads.
    folders = sorted({folder for _, folder, _ in folder_states})
    fact_df = warehouse.scan(feed.fact, folders).selectExpr(
        "*",
        _month_expr(feed),
        f"{ROW_FOLDER_EXPR if folders else 'string(NULL)'} AS folder",
    )
    partition_cols = [*feed.system_columns, "month"]
    folder_stats_df = aggregate(
        fact_df,
        ["folder", *partition_cols],
        held="count(*)",
        amount=f"sum({amount_col})",
    )
    changes_df = _changes_by_month(read_images(warehouse, feed, start_commit), feed)
    return aggregate(
        folder_stats_df.join(folder_states_df, "folder").unionByName(
            changes_df, allowMissingColumns=True
        ),
        ["src_file_date", *partition_cols],
        **{
            change_type: f"count_if(move = '{change_type}')"
            for change_type in _CHANGE_TYPES
        },
        rows_after="coalesce(sum(held), 0)",
        total="CAST(coalesce(sum(amount), 0) AS decimal(38,4))",
        rows_written="coalesce(sum(held) FILTER (WHERE is_new), 0)",
    )


def _changes_by_month(images_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per change and affected month, with the change type in ``move``."""
    changes_df = aggregate(
        images_df.selectExpr("*", _month_expr(feed)),
        ["src_file_date", *feed.key_columns],
        is_new="bool_or(image = 'INSERT')",
        old=f"max(month) FILTER (WHERE {IS_RETRACTION})",
        new=f"max(month) FILTER (WHERE NOT {IS_RETRACTION})",
    )
    change_map_expr = """CASE WHEN is_new THEN map('inserted', new)
                    WHEN old <=> new THEN map('updated', new)
                    ELSE map('moved_out', old, 'moved_in', new) END"""
    return changes_df.selectExpr(
        "src_file_date",
        *feed.system_columns,
        f"explode({change_map_expr}) AS (move, month)",
    )


def _month_expr(feed: Feed) -> str:
    return f"trunc({feed.aged_by}, 'month') AS month"
