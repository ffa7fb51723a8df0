"""Appends to a feed's staging table, with precomputed totals so later loads can skip a scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from batchwright.operators.control import batch_totals
from batchwright.operators.grouping import aggregate
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.sources.inline import create_literal_df
from batchwright.sources.tables import Tables, get_partition_value
from batchwright.sources.warehouse import Transaction


def stage_rows(transaction: Transaction, feed: Feed, df: DataFrame) -> None:
    """Append to staging by date, recording each folder's row count and latest arrival time."""
    warehouse = transaction.warehouse
    transaction.append(feed.extract, df).write()
    folders = transaction.folders_of(feed.extract)
    new_folders = set(folders) - set(warehouse.folders_of(feed.extract))
    folder_by_date = {
        get_partition_value(feed.extract, folder): folder
        for folder in sorted(new_folders)
    }
    totals = batch_totals(
        warehouse.scan(feed.extract, list(folder_by_date.values()))
    ).collect()
    new_totals = [
        {"folder": folder_by_date[str(row[BATCH_DATE])], **row.asDict()}
        for row in totals
    ]
    folder_totals = [*_read_folder_totals(warehouse, feed, folders), *new_totals]
    transaction.replace(
        feed.landings,
        create_literal_df(warehouse.spark, folder_totals, feed.landings.ddl),
    )


def get_staged_totals(tables: Tables, feed: Feed) -> DataFrame:
    """Return exact ``batch_totals`` for staging, scanning only folders without stored totals."""
    folders = tables.folders_of(feed.extract)
    folder_totals = _read_folder_totals(tables, feed, folders)
    untracked_folders = sorted(
        set(folders) - {entry["folder"] for entry in folder_totals}
    )
    scanned_totals_df = batch_totals(tables.scan(feed.extract, untracked_folders))
    if not folder_totals:
        return scanned_totals_df
    stored_totals_df = create_literal_df(
        tables.spark, folder_totals, feed.landings.ddl
    ).drop("folder")
    return aggregate(
        stored_totals_df.unionByName(scanned_totals_df),
        [BATCH_DATE],
        batch_rows="sum(batch_rows)",
        last_loaded_at="max(last_loaded_at)",
    )


def _read_folder_totals(
    tables: Tables, feed: Feed, folders: Sequence[str]
) -> list[dict]:
    """Read stored totals, one row per folder. Folders are immutable, so totals never go stale."""
    if feed.landings.name not in tables.folders:
        return []
    folder_set = set(folders)
    return [
        row.asDict()
        for row in tables.read(feed.landings).collect()
        if row.folder in folder_set
    ]
