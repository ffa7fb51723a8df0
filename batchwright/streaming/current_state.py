"""Maintain the current state of each key from rows that may be late, duplicated or out of order."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from batchwright.operators.conform import conform, filter_valid_rows
from batchwright.operators.grouping import get_latest_rows
from batchwright.operators.partitions import estimated_bytes
from batchwright.plans.feed import ARRIVAL_ORDER, BATCH_DATE, Feed
from batchwright.plans.tables import Table
from batchwright.sources.buckets import bucket_count, read_bucketed, write_bucketed
from batchwright.sources.scratch import Scratch
from batchwright.sources.segments import ROW_FOLDER_EXPR, get_short_folder_name
from batchwright.sources.warehouse import Warehouse
from batchwright.streaming.runner import StreamJob

# Each micro-batch adds a folder to its extract batch. At this limit, the next write compacts them.
MOST_FOLDERS_PER_BATCH = 32

_SEGMENT_PATTERN = re.compile(
    r"/segment=(?P<batch>[^/_]+)_in_(?P<buckets>\d+)_buckets$"
)


class CurrentStateStream(StreamJob):
    """Tracks the conformed ``columns`` of each key's latest valid row, and the key's batch dates.

    After each micro-batch, ``table`` holds one row per key, stored in a folder of the latest
    extract batch containing that key. A micro-batch writes only the changed rows and rewrites the
    folders they came from, so keys that no longer appear in the extracts are not repeatedly
    rewritten. All folders are bucketed by key, so only new rows are shuffled. Merging a key's state
    is order-independent and idempotent, and a replayed micro-batch writes nothing.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed, columns: Sequence[str]):
        super().__init__(warehouse, f"{feed.fact_name}_current")
        self._feed = feed
        self._latest = [*ARRIVAL_ORDER, *columns]
        schema = {
            feed.match_key: "string",
            **{column: feed.extract.columns[column] for column in ARRIVAL_ORDER},
            **{column: feed.conformed_types[column] for column in columns},
            "listed_in": "array<date>",
        }
        self.table = Table(self.name, schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_rows(conform(stream_df, self._feed), self._feed)
        return valid_df.selectExpr(self._feed.match_key, *self._latest)

    def apply(self, rows: DataFrame, micro_batch_id: int) -> None:
        spark = self.warehouse.spark
        key = self._feed.match_key
        folders = self.warehouse.folders_of(self.table)
        with Scratch(spark, "trigger") as scratch:
            dates_expr = f"collect_set({BATCH_DATE})"
            updates_df = scratch.store(
                get_latest_rows(rows, [key], ARRIVAL_ORDER, listed_in=dates_expr)
            )
            total_bytes = estimated_bytes(
                self.warehouse.read(self.table)
            ) + estimated_bytes(updates_df)
            count = bucket_count(spark, total_bytes, _get_bucket_count(folders))
            if not folders:
                self._publish(updates_df, [], count)
                return
            existing_df = self._stored(folders, count)
            changes_df = scratch.store(
                self._changes(existing_df, updates_df.repartition(count, key))
            )
            if affected_folders := {
                row.folder for row in changes_df.select("folder").distinct().collect()
            }:
                to_compact = (
                    _find_folders_to_compact(folders)
                    if count == _get_bucket_count(folders)
                    else set(folders)
                )
                to_rewrite = [
                    f
                    for f in folders
                    if f in to_compact or get_short_folder_name(f) in affected_folders
                ]
                self._publish(changes_df.drop("folder"), to_rewrite, count)

    def _stored(self, folders: Sequence[str], count: int) -> DataFrame:
        """Read stored rows with their source ``folder``, in ``count`` partitions by key."""
        spark = self.warehouse.spark
        key = self._feed.match_key
        folder_expr = f"{ROW_FOLDER_EXPR} AS folder"
        if count == _get_bucket_count(folders):
            return read_bucketed(spark, self.table, folders, key, count, folder_expr)
        df = self.warehouse.scan(self.table, folders)
        return df.selectExpr("*", folder_expr).repartition(count, key)

    def _changes(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the merged row for each new or changed key, with its previous row's ``folder``."""
        key = self._feed.match_key
        row_expr = f"struct({', '.join(self._latest)})"
        old_df = existing_df.selectExpr(
            key, f"{row_expr} AS old", "listed_in AS old_dates", "folder"
        )
        new_df = updates_df.selectExpr(
            key, f"{row_expr} AS new", "listed_in AS new_dates"
        )
        dates_expr = "coalesce(array_union(old_dates, new_dates), new_dates)"
        return (
            new_df.join(old_df.hint("merge"), key, "left")
            .selectExpr(
                "*", "greatest(old, new) AS latest", f"{dates_expr} AS listed_in"
            )
            .filter("NOT (latest <=> old AND listed_in <=> old_dates)")
            .selectExpr(key, "latest.*", "listed_in", "folder")
        )

    def _publish(
        self, changes_df: DataFrame, folders_to_rewrite: Sequence[str], count: int
    ) -> None:
        """Upsert ``changes_df``, replacing ``folders_to_rewrite`` and keeping their other rows."""
        key = self._feed.match_key
        output_path = self.warehouse.new_folder(self.name)
        df = changes_df.repartition(count, key)
        if folders_to_rewrite:
            existing_df = self._stored(folders_to_rewrite, count).drop("folder")
            df = existing_df.join(df.select(key).hint("merge"), key, "anti").union(df)
        output_df = df.selectExpr(
            "*", f"concat({BATCH_DATE}, '_in_{count}_buckets') AS segment"
        )

        def write_segments() -> list[str]:
            write_bucketed(output_df, output_path, key, count, partitioned_by="segment")
            return self.warehouse.partitions_in(output_path)

        retained = (
            f
            for f in self.warehouse.folders_of(self.table)
            if f not in folders_to_rewrite
        )
        self.warehouse.transaction().point(self.table, retained).add(
            self.table, write_segments
        ).commit()


def _get_bucket_count(folders: Sequence[str]) -> int:
    """Return the bucket count shared by all the folders, or 0 if there is none."""
    counts = {
        int(match["buckets"]) if match else 0
        for match in map(_SEGMENT_PATTERN.search, folders)
    }
    return counts.pop() if len(counts) == 1 else 0


def _find_folders_to_compact(folders: Sequence[str]) -> set[str]:
    """Return the folders of every batch that has reached the compaction threshold."""
    batch_by_folder = {
        folder: _SEGMENT_PATTERN.search(folder)["batch"] for folder in folders
    }
    counts = Counter(batch_by_folder.values())
    return {
        folder
        for folder, batch in batch_by_folder.items()
        if counts[batch] >= MOST_FOLDERS_PER_BATCH
    }
