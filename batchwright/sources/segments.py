"""Fact storage partitioned by source system and month, so changes write only affected segments.

Rows go cold as they age, so most months are unchanged between loads. Deleting or updating a row
rewrites its folder; insert-only changes append a folder to the segment. All folders share the same
bucketing by match key, so none of these operations shuffles existing rows.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from math import ceil, isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.operators.joins import choose_join_hint
from batchwright.operators.merge import with_match_key
from batchwright.operators.partitions import estimated_bytes
from batchwright.operators.source_systems import HomeSource
from batchwright.plans.feed import Feed
from batchwright.plans.tables import Table
from batchwright.session import shuffle_partitions
from batchwright.sources.buckets import read_bucketed, write_bucketed
from batchwright.sources.key_search import build_in_predicate
from batchwright.sources.warehouse import Transaction, Warehouse

# The last two path components of a row's folder, which uniquely identify that folder.
ROW_FOLDER_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2)"
)

# A task may have to sort a whole bucket, which is many times larger in memory than on disk.
_BUCKET_BYTES = 32 << 20
_MAX_GROWTH_FACTOR = 8
_MAX_BUCKETS = 100_000
_SMALL_FILE_BYTES = 64 * 1024

# Once a segment has this many appended folders, the next change compacts them.
_MOST_ADDED_FOLDERS = 8

_ALL_MONTHS = "all"
_SEGMENT_PATTERN = re.compile(
    r"/segment=(?P<system>[^/]+)_(?P<month>[^/_]+)_in_(?P<buckets>\d+)_buckets$"
)


class SegmentedTable:
    """A feed's published fact table, or another ``table`` with the same schema.

    An adopted table is not segmented until its first change. Source systems other than ``home``
    then get a single segment for all months, since the feed does not write to them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed: Feed,
        home: HomeSource | None,
        table: Table | None = None,
    ):
        self._warehouse = warehouse
        self._feed = feed
        self._home = home
        self._table = table or feed.fact
        self._layout = Table(
            self._table.name, {**self._table.columns, feed.match_key: "string"}
        )
        self._identity = f"struct({', '.join(feed.key_columns)})"
        self.folders = list(warehouse.folders_of(self._table))
        self._names = {
            folder: _SEGMENT_PATTERN.search(folder) for folder in self.folders
        }
        bucket_counts = {
            match and int(match["buckets"]) for match in self._names.values()
        }
        self.buckets: int | None = (
            bucket_counts.pop() if len(bucket_counts) == 1 else None
        )

    def own_folders_with(self, keys: DataFrame) -> list[str]:
        """Return the folders that may contain home-source rows with the given match keys.

        Only the key column is read. Small key sets also prune row groups by min/max statistics.
        """
        if not self.buckets:
            return self.folders
        system = "_".join(map(str, self._home.ids.values()))
        home_folders = [
            folder for folder, match in self._names.items() if match["system"] == system
        ]
        if not home_folders:
            return []
        key = self._feed.match_key
        home_df = self._located(home_folders)
        if predicate := build_in_predicate(keys.select(key)):
            return self._folders_of(home_df.filter(predicate))
        return self._folders_of(home_df.join(self.wanted(keys), key, "semi"))

    def wanted(self, rows: DataFrame) -> DataFrame:
        """Return the distinct match keys of ``rows``, hinted as the build side of a join."""
        keys = rows.select(self._feed.match_key)
        return self.aligned(keys).distinct().hint(self._join_method(keys))

    def read(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders`` with the match key column, in one partition per bucket."""
        if self.buckets and folders:
            return self._located(folders).drop("folder")
        return with_match_key(self._warehouse.scan(self._table, folders), self._feed)

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Co-partition ``rows`` with the table's buckets by match key."""
        return (
            rows.repartition(self.buckets, self._feed.match_key)
            if self.buckets
            else rows
        )

    def replaced(
        self, existing_df: DataFrame, deletes_df: DataFrame, inserts_df: DataFrame
    ) -> DataFrame:
        """Return ``existing_df`` minus rows matching ``deletes_df`` by key, plus ``inserts_df``."""
        return self._replaced(
            existing_df, self._named(deletes_df, self.buckets), inserts_df, self.buckets
        )

    def change(
        self,
        transaction: Transaction,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        candidate_folders: Sequence[str] | None = None,
    ) -> None:
        """Apply deletes and inserts, leaving unaffected folders in place.

        If given, ``candidate_folders`` lists the only folders that can contain rows to delete. A
        bucketed table is fully rewritten only once its buckets reach eight times their target size.
        """
        table_df = self._warehouse.scan(self._table, self.folders)
        size = estimated_bytes(table_df) + estimated_bytes(inserts_df)
        if self.buckets and _MAX_GROWTH_FACTOR * self.buckets > min(
            size / _BUCKET_BYTES, _MAX_BUCKETS
        ):
            num_buckets, folders_to_rewrite = self.buckets, self._crowded_folders()
            delete_keys_df = self._named(deletes_df, num_buckets)
            if folders_to_scan := (
                self.folders if candidate_folders is None else candidate_folders
            ):
                matched_df = self._join_rows(
                    self._located(folders_to_scan), delete_keys_df, "semi"
                )
                folders_to_rewrite = sorted(
                    {*folders_to_rewrite, *self._folders_of(matched_df)}
                )
            existing_df = self.read(folders_to_rewrite)
        else:
            num_buckets, folders_to_rewrite = self._buckets_for(size), self.folders
            delete_keys_df = self._named(deletes_df, num_buckets)
            existing_df = with_match_key(table_df, self._feed).repartition(
                num_buckets, self._feed.match_key
            )
        rows = self._replaced(existing_df, delete_keys_df, inserts_df, num_buckets)
        transaction.point(
            self._table, (f for f in self.folders if f not in folders_to_rewrite)
        )
        self._write(transaction, rows, num_buckets, self._monthly())

    def arrange(self, transaction: Transaction, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, partitioning every source system by month."""
        num_buckets = self._buckets_for(estimated_bytes(rows))
        keyed_df = with_match_key(rows, self._feed).repartition(
            num_buckets, self._feed.match_key
        )
        self._write(transaction.point(self._table, []), keyed_df, num_buckets, "true")

    def _located(self, folders: Sequence[str]) -> DataFrame:
        spark = self._warehouse.spark
        key = self._feed.match_key
        folder_expr = f"{ROW_FOLDER_EXPR} AS folder"
        return read_bucketed(
            spark, self._layout, folders, key, self.buckets, folder_expr
        )

    def _folders_of(self, df: DataFrame) -> list[str]:
        short_names = {row.folder for row in df.select("folder").distinct().collect()}
        return [
            folder
            for folder in self.folders
            if get_short_folder_name(folder) in short_names
        ]

    def _crowded_folders(self) -> list[str]:
        """Return the folders to compact: all but the first in each segment over the limit."""
        by_segment = defaultdict(list)
        for folder, match in self._names.items():
            by_segment[match["system"], match["month"]].append(folder)
        return [
            f
            for folders in by_segment.values()
            if len(folders) > _MOST_ADDED_FOLDERS
            for f in folders[1:]
        ]

    def _monthly(self) -> str:
        """Return a SQL predicate for the rows to partition by month (all after ``arrange``)."""
        all_monthly = self.buckets and all(
            m["month"] != _ALL_MONTHS for m in self._names.values()
        )
        return self._home.is_own if self._home and not all_monthly else "true"

    def _buckets_for(self, size: int) -> int:
        """Choose a bucket count, balancing parallelism against file size for small tables.

        For large tables, bound the bucket size and round up to a multiple of the core count.
        """
        cores = self._warehouse.spark.sparkContext.defaultParallelism
        required = ceil(size / _BUCKET_BYTES)
        if required > cores:
            return min(cores * ceil(required / cores), _MAX_BUCKETS)
        return max(1, required, min(cores, isqrt(size // _SMALL_FILE_BYTES)))

    def _replaced(
        self,
        existing_df: DataFrame,
        delete_keys_df: DataFrame,
        inserts_df: DataFrame,
        num_buckets: int | None,
    ) -> DataFrame:
        inserts_df = inserts_df.selectExpr(*existing_df.columns)
        if num_buckets:
            inserts_df = inserts_df.repartition(num_buckets, self._feed.match_key)
        # This union order preserves partitioning, so one task writes both sides of each bucket.
        return inserts_df.union(self._join_rows(existing_df, delete_keys_df, "anti"))

    def _named(self, rows: DataFrame, num_buckets: int | None) -> DataFrame:
        """Return the match key and composite key of ``rows``, hinted as a join's build side."""
        key = self._feed.match_key
        keys_df = rows.selectExpr(key, f"{self._identity} AS _identity")
        partitioned_df = (
            keys_df.repartition(num_buckets, key) if num_buckets else keys_df
        )
        # Spark would resize a shuffle directly below a join, and then shuffle existing rows twice.
        return partitioned_df.withColumnRenamed(key, "_key").hint(
            self._join_method(keys_df)
        )

    def _join_method(self, keys: DataFrame) -> str:
        return choose_join_hint(
            keys, self.buckets or shuffle_partitions(keys.sparkSession)
        )

    def _join_rows(
        self, existing_df: DataFrame, keys_df: DataFrame, how: str
    ) -> DataFrame:
        # A second equality would extend the join key, which would no longer match the bucketing.
        identity_matches = f"array_contains(array(_identity), {self._identity})"
        return existing_df.join(
            keys_df,
            F.expr(f"{self._feed.match_key} = _key AND {identity_matches}"),
            how,
        )

    def _write(
        self,
        transaction: Transaction,
        rows: DataFrame,
        num_buckets: int,
        monthly_predicate: str,
    ) -> None:
        """Add one folder per segment, partitioning rows matching ``monthly_predicate`` by month."""
        feed = self._feed
        folder = self._warehouse.new_folder(self._table.name)
        month_expr = f"coalesce(left(string({feed.aged_by}), 7), 'undated')"
        parts = [
            *(f"coalesce(string({column}), 'none')" for column in feed.system_columns),
            f"IF({monthly_predicate}, {month_expr}, '{_ALL_MONTHS}')",
            f"'in_{num_buckets}_buckets'",
        ]
        segment_expr = f"concat_ws('_', {', '.join(parts)}) AS segment"
        segmented_df = rows.selectExpr(*self._layout.columns, segment_expr)

        def write() -> list[str]:
            write_bucketed(
                segmented_df,
                folder,
                feed.match_key,
                num_buckets,
                partitioned_by="segment",
            )
            return self._warehouse.partitions_in(folder)

        transaction.add(self._table, write)


def get_short_folder_name(folder: str) -> str:
    """Return the last two path components of ``folder``, matching ``ROW_FOLDER_EXPR``."""
    return "/".join(folder.split("/")[-2:])
