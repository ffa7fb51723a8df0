"""Commit a table and its control rows atomically.

Files are immutable. Each write goes to a new folder under ``data/``. A small *pointer* file (a
manifest) lists the folders that make up the tables of one owner, such as a feed, and each commit
adds a new version of it. Readers use the latest version, so they never see the output of a failed
or killed run. Each pointer has one writer at a time, and writers of different pointers are
independent.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from batchwright.functions.sql_text import is_in
from batchwright.plans.tables import EXECUTION_LOG, Table
from batchwright.session import run_concurrently
from batchwright.sources.folders import Folder, SequentialJsonLog, ExclusiveFolder
from batchwright.sources.scratch import Scratch
from batchwright.sources.tables import (
    EVENT_FOLDERS,
    WRITE_FOLDER_PREFIX,
    Tables,
    get_partition_value,
)

LOG_FOLDER = "log"

# Empty placeholder file, so that a glob over all feeds' log folders always has a match.
EMPTY_EVENTS_FILE = "none.json"

_ADOPTED_FILE = "adopted.json"
_POINTERS_FOLDER = "pointers"
_DATA_FOLDER = "data"


class CommitConflict(Exception):
    """Raised when another writer committed to the same tables first. Nothing is published."""


class Warehouse(Tables):
    """A snapshot of the tables as of the last open or refresh, plus this instance's own commits.

    A table that was never written is empty. ``marks`` holds job progress metadata, committed
    atomically with the data. ``version`` is the total number of commits.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, {})
        self.root = Folder(spark, root)
        self._made: list[ExclusiveFolder] = []
        self._adopted = json.loads(self.root.read_text(_ADOPTED_FILE))
        self.refresh()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        source: Tables | None = None,
        only: Sequence[Table] = (),
    ) -> "Warehouse":
        """Create a warehouse, optionally adopting the tables in ``source``, or ``only`` a subset.

        Adopted files are read in place and never modified.
        """
        source_folders = source.folders if source else {}
        folder = Folder(spark, root)
        adopted = {table.name: source.folders_of(table) for table in only} or dict(
            source_folders
        )
        event_folders = (
            source_folders.get(EVENT_FOLDERS, [])
            if not only or EXECUTION_LOG in only
            else []
        )
        adopted[EVENT_FOLDERS] = [*event_folders, f"{folder.path}/{LOG_FOLDER}"]
        for name in (_POINTERS_FOLDER, _DATA_FOLDER):
            folder.create(name)
        folder.create_file(f"{LOG_FOLDER}/{EMPTY_EVENTS_FILE}", b"")
        folder.create_file(_ADOPTED_FILE, json.dumps(adopted, indent=1).encode())
        return cls(spark, root)

    def refresh(self) -> None:
        """Reload the latest pointers to pick up commits from other writers."""
        self._pointers = {}
        for owner in self.root.names(_POINTERS_FOLDER):
            pointer_log = self._pointer_files(owner)
            if latest_version := pointer_log.count():
                self._pointers[owner] = json.loads(pointer_log.read(latest_version))
        self._follow_pointers()

    def folders_of(self, table: Table) -> Sequence[str]:
        return self.folders.get(table.name, [])

    def new_folder(self, name: str) -> str:
        folder = ExclusiveFolder(
            self.spark,
            f"{self.root.path}/{_DATA_FOLDER}/{name}",
            f"{WRITE_FOLDER_PREFIX}w",
        )
        self._made.append(folder)
        return folder.path

    def write(self, table: Table, rows: DataFrame) -> list[str]:
        """Write rows without committing. Return the output folder, or one folder per partition."""
        folder = self.new_folder(table.name)
        columns, options = list(table.columns), {}
        if table.search_key:
            columns.append("{1} AS {0}".format(*table.search_key))
            options = _build_bloom_filter_options(table.search_key[0])
        writer = rows.selectExpr(*columns).write.options(**options)
        writer.parquet(folder, partitionBy=table.partitioned_by)
        return self.partitions_in(folder) if table.partitioned_by else [folder]

    def partitions_in(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self.root.names(folder) if "=" in name]

    def transaction(self) -> "Transaction":
        return Transaction(self)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table in its own commit, then read it back and return it."""
        self.transaction().replace(table, rows).commit()
        return self.read(table)

    def publish(
        self, owner: str, changes: Mapping[str, Sequence[str]], marks: Mapping[str, Any]
    ) -> None:
        """Commit the owner's next pointer version, failing if it has changed since it was read."""
        for other_owner, pointer in self._pointers.items():
            if other_owner != owner and (
                conflicts := pointer["folders"].keys() & changes.keys()
            ):
                raise CommitConflict(
                    f"{', '.join(conflicts)} is written by {other_owner}, not by {owner}"
                )
        old_pointer = self._pointers.get(
            owner, {"number": 0, "folders": {}, "marks": {}}
        )
        new_pointer = {
            "number": old_pointer["number"] + 1,
            "folders": {**old_pointer["folders"], **changes},
            "marks": {**old_pointer["marks"], **marks},
        }
        try:
            self._pointer_files(owner).add(
                new_pointer["number"], json.dumps(new_pointer, indent=1)
            )
        except FileExistsError:
            raise CommitConflict(
                f"{owner} has changed since this run read it"
            ) from None
        self._pointers[owner] = new_pointer
        self._follow_pointers()

    def unused_folders(self) -> list[str]:
        """Return unreferenced data folders, which are safe to delete once no reader uses them."""
        latest_snapshot = Warehouse(self.spark, self.root.path)
        referenced = {
            folder for folders in latest_snapshot.folders.values() for folder in folders
        }

        def find_unreferenced(parent: str) -> Iterator[str]:
            for folder in sorted(set(self.partitions_in(parent)) - referenced):
                has_referenced_child = any(
                    path.startswith(f"{folder}/") for path in referenced
                )
                yield from (
                    find_unreferenced(folder) if has_referenced_child else [folder]
                )

        table_paths = (
            f"{self.root.path}/{_DATA_FOLDER}/{name}"
            for name in self.root.names(_DATA_FOLDER)
        )
        return [
            folder
            for table_path in table_paths
            for folder in find_unreferenced(table_path)
        ]

    def remove_own_unused_folders(self) -> None:
        """Delete the folders written by this instance that no current pointer references.

        Use this for data that must not be retained. Readers still on an older snapshot will fail.
        """
        self.refresh()
        referenced = {folder for folders in self.folders.values() for folder in folders}
        for folder in self._made:
            folder.remove_all_but(referenced)

    def _pointer_files(self, owner: str) -> SequentialJsonLog:
        return SequentialJsonLog(self.root, f"{_POINTERS_FOLDER}/{owner}")

    def _follow_pointers(self) -> None:
        folders, marks = dict(self._adopted), {}
        for pointer in self._pointers.values():
            folders |= pointer["folders"]
            marks |= pointer["marks"]
        self.folders, self.marks = folders, marks
        self.version = sum(pointer["number"] for pointer in self._pointers.values())


class Transaction:
    """Staged changes to one owner's tables and ``marks`` that become visible on ``commit``."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.marks: dict[str, Any] = {}
        self._owner: str | None = None
        self._changed: dict[str, list[str]] = {}
        self._queued: list[Callable[[], None]] = []

    def folders_of(self, table: Table) -> Sequence[str]:
        """Return the table's folders, including the uncommitted changes written so far."""
        return self._changed.get(table.name, self.warehouse.folders_of(table))

    def point(self, table: Table, folders: Iterable[str]) -> "Transaction":
        """Set the table's folder list to folders that have already been written."""
        owner = table.owner or table.name
        if self._owner not in (None, owner):
            raise ValueError(
                f"{table.name} cannot be committed with the tables of {self._owner}"
            )
        self._owner = owner
        self._changed.setdefault(table.name, [])[:] = list(folders)
        return self

    def add(self, table: Table, write_fn: Callable[[], Sequence[str]]) -> "Transaction":
        """Queue ``write_fn``. When it runs, the folders it returns are added to the table."""
        self.point(table, self.folders_of(table))
        self._queued.append(lambda: self._changed[table.name].extend(write_fn()))
        return self

    def append(self, table: Table, rows: DataFrame) -> "Transaction":
        return self.add(table, lambda: self.warehouse.write(table, rows))

    def replace(self, table: Table, rows: DataFrame) -> "Transaction":
        """Overwrite a table. ``rows`` can safely be derived from the table being overwritten."""
        return self.point(table, []).append(table, rows)

    def drop_dates(self, table: Table, dates: Sequence[date]) -> "Transaction":
        """Drop date partitions. Adopted data containing these dates is rewritten by date, once."""
        dates_to_drop = {day.isoformat() for day in dates}
        retained = [
            f
            for f in self.folders_of(table)
            if get_partition_value(table, f) not in dates_to_drop
        ]
        self.point(table, retained)
        if unpartitioned := [
            folder for folder in retained if not get_partition_value(table, folder)
        ]:
            df = self.warehouse.scan(table, unpartitioned)
            drop_condition = is_in(table.partitioned_by, dates)
            if not df.filter(drop_condition).isEmpty():
                self.point(
                    table,
                    (folder for folder in retained if folder not in unpartitioned),
                )
                self.append(table, df.filter(f"({drop_condition}) IS NOT TRUE"))
        return self

    def append_routed(
        self, tables: Sequence[Table], rows: DataFrame, route_expr: str
    ) -> "Transaction":
        """Write immediately, in one pass, to several tables that share a partition column.

        ``route_expr`` gives each row's target table name. ``rows`` must have every table's columns.
        """
        folder = self.warehouse.new_folder(f"{tables[0].name}-routed")
        columns = dict.fromkeys(column for table in tables for column in table.columns)
        routed_df = rows.selectExpr(*columns, f"{route_expr} AS route")
        routed_df.write.parquet(folder, partitionBy=["route", tables[0].partitioned_by])
        for table in tables:
            if self.warehouse.root.has(route_path := f"{folder}/route={table.name}"):
                self.point(
                    table,
                    [
                        *self.folders_of(table),
                        *self.warehouse.partitions_in(route_path),
                    ],
                )
        return self

    def write(self) -> None:
        """Run the queued writes concurrently without committing them."""
        pending_writes, self._queued = self._queued, []
        run_concurrently(self.warehouse.spark, *pending_writes)

    def commit(self, **marks: Any) -> None:
        self.write()
        if self._changed:
            self.warehouse.publish(self._owner, self._changed, self.marks | marks)


def is_warehouse(spark: SparkSession, location: str) -> bool:
    return Folder(spark, location).has(_ADOPTED_FILE)


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open a warehouse, or a plain folder with one ``<table>.parquet`` file or folder per table."""
    if is_warehouse(spark, location):
        return Warehouse(spark, location)
    folder = Folder(spark, location)
    files = [name for name in folder.names() if name.endswith(".parquet")]
    return Tables(
        spark, {f.removesuffix(".parquet"): [f"{folder.path}/{f}"] for f in files}
    )


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table from a warehouse or a plain folder of tables."""
    return open_tables(spark, location).read(table)


def open_branch(
    spark: SparkSession, location: str, only: Sequence[Table] = ()
) -> Warehouse:
    """Create a temporary shallow clone of the tables at ``location``, or ``only`` a subset.

    No data is copied and the source is never modified, so any job can be tested on real data.
    """
    tables = open_tables(spark, location)
    return Warehouse.create(spark, Scratch(spark, "branch").path, tables, only)


def _build_bloom_filter_options(column: str) -> dict[str, object]:
    """Return Bloom filter options: sized per row group, with an FPP suited to 1,000-key lookups."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 0.0001,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.candidates.number": 10,
        "parquet.bloom.filter.max.bytes": 4 << 20,
    }
