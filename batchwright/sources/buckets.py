"""Bucketed storage that lets rows be joined on the bucket key without a shuffle.

Other readers see plain Parquet files. Spark only supports bucketing through its catalog, so the
folders are temporarily registered as an external table.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from batchwright.functions.sql_text import literal
from batchwright.plans.tables import Table
from batchwright.session import wide_steps_unfused
from batchwright.sources.tables import to_glob_patterns
from batchwright.sources.warehouse import Transaction, Warehouse

_BUCKET_BYTES = 128 * 1024 * 1024
_MIN_BUCKET_BYTES = 256 * 1024


class Buckets:
    """The folder among a table's ``folders``, if any, bucketed by the string column ``key``.

    The folder name encodes ``label`` and the bucket count.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        folders: Sequence[str],
        key: str,
        label: str,
    ):
        self._warehouse = warehouse
        self._table = table
        self._key = key
        self._label = label
        self._layout = Table(table.name, {**table.columns, key: "string"})
        self.folder, self.count = None, 0
        for folder in folders:
            if match := re.search(rf"/{re.escape(label)}_in_(\d+)_buckets$", folder):
                self.folder, self.count = folder, int(match[1])

    def read(self) -> DataFrame:
        spark = self._warehouse.spark
        return read_bucketed(spark, self._layout, [self.folder], self._key, self.count)

    def count_for(self, size_bytes: int) -> int:
        return bucket_count(self._warehouse.spark, size_bytes, self.count)

    def replace(self, transaction: Transaction, rows: DataFrame, count: int) -> None:
        """Replace the bucketed folder with ``rows``, already in ``count`` partitions by key."""
        table = self._table
        folder = (
            f"{self._warehouse.new_folder(table.name)}/{self._label}_in_{count}_buckets"
        )

        def write() -> list[str]:
            write_bucketed(
                rows.selectExpr(*self._layout.columns), folder, self._key, count
            )
            return [folder]

        retained_folders = (
            path for path in transaction.folders_of(table) if path != self.folder
        )
        transaction.point(table, retained_folders).add(table, write)


def bucket_count(spark: SparkSession, size_bytes: int, current_count: int) -> int:
    """Return the bucket count, keeping ``current_count`` until at least double is needed."""
    cores = spark.sparkContext.defaultParallelism
    required = max(
        1, ceil(size_bytes / _BUCKET_BYTES), min(cores, size_bytes // _MIN_BUCKET_BYTES)
    )
    return current_count if 2 * current_count > required else required


def read_bucketed(
    spark: SparkSession,
    table: Table,
    folders: Sequence[str],
    key: str,
    count: int,
    *extra_exprs: str,
) -> DataFrame:
    """Read folders that each have ``count`` buckets. ``extra_exprs`` may use file metadata."""

    def read(pattern: str) -> DataFrame:
        with _temp_table_name(spark) as name:
            spark.sql(f"""
                CREATE TABLE {name} ({table.ddl}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {count} BUCKETS
                LOCATION {literal(pattern)}""")
            return spark.table(name).selectExpr("*", *extra_exprs)

    return reduce(DataFrame.union, map(read, to_glob_patterns(folders)))


def write_bucketed(
    rows: DataFrame,
    folder: str,
    key: str,
    count: int,
    partitioned_by: str | None = None,
) -> None:
    """Write one bucket per task. ``rows`` must already be in ``count`` partitions by ``key``."""
    with wide_steps_unfused(rows.sparkSession), _temp_table_name(
        rows.sparkSession
    ) as name:
        writer = rows.write.bucketBy(count, key).sortBy(key)
        writer.saveAsTable(name, "parquet", partitionBy=partitioned_by, path=folder)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    name = f"spark_catalog.default.batchwright_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
