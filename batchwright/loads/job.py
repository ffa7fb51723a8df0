"""Shared state for the steps of a load."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import is_in
from batchwright.loads.batches import Batch, Batches
from batchwright.loads.execution_log import ExecutionLog
from batchwright.operators.control import (
    batch_states,
    filter_feed_control,
    record_loads,
    select_batches,
)
from batchwright.plans.feed import Feed
from batchwright.plans.run import Run
from batchwright.plans.tables import CONTROL
from batchwright.sources.inline import create_literal_df
from batchwright.sources.landing import get_staged_totals
from batchwright.sources.tables import (
    Tables,
    prune_folders_by_date,
    get_partition_value,
)
from batchwright.sources.warehouse import Transaction, Warehouse

# Given the change images, adds derived table updates to a transaction that modifies the fact table.
PreCommitHook = Callable[[Transaction, DataFrame], None]

_LOADED_BATCH_SCHEMA = "target_tbl_name string, src_file_date date, batch_rows bigint, last_loaded_at timestamp_ntz"


class LoadJob:
    """One run of a feed's loads against a warehouse. It never writes another feed's data.

    The run reads a snapshot of the staging table taken at construction. Late-arriving rows make
    their batch pending again for the next run.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed: Feed,
        run: Run,
        hooks: Sequence[PreCommitHook] = (),
    ):
        self.warehouse = warehouse
        self.feed = feed
        self.run = run
        self.followers = hooks
        self.log = ExecutionLog(warehouse, feed.fact_name, run)
        self._staging = Tables(
            warehouse.spark, {feed.extract_name: [], **warehouse.folders}
        )

    def staged_folders(self, dates: Sequence[date]) -> list[str]:
        """Return the staging folders that may contain rows for the given batch dates."""
        return prune_folders_by_date(
            self.feed.extract, self._staging.folders_of(self.feed.extract), dates
        )

    def staged_rows(self, dates: Sequence[date]) -> DataFrame:
        """Read the raw rows for the given dates, pruning other partitions before file listing."""
        staged_df = self._staging.scan(self.feed.extract, self.staged_folders(dates))
        return select_batches(staged_df, dates)

    def control_rows(self) -> DataFrame:
        """Return the feed's control rows, using adopted rows for targets it has not loaded yet."""
        table = self.feed.control
        warehouse = self.warehouse
        loaded_targets = {
            get_partition_value(table, folder) for folder in warehouse.folders_of(table)
        }
        is_adopted = is_in(
            "target_tbl_name", sorted(set(self.feed.targets) - loaded_targets)
        )
        adopted_df = warehouse.scan(CONTROL, warehouse.folders_of(CONTROL)).filter(
            is_adopted
        )
        return filter_feed_control(adopted_df, self.feed).union(warehouse.read(table))

    def find_batches(self, targets: Sequence[str] = ()) -> Batches:
        """Determine batch states by comparing staging with the current control rows.

        Failures are logged against ``targets``, which defaults to the fact table.
        """
        with self.log.discovery(targets or [self.feed.fact.control_name]):
            totals_df = get_staged_totals(self._staging, self.feed)
            states = batch_states(totals_df, self.control_rows(), self.feed).collect()
        return Batches(self.feed, [Batch(**state.asDict()) for state in states])

    def write_control(self, batches: Sequence[Batch]) -> list[str]:
        """Write each target's control rows, updated for ``batches``, without publishing them."""
        loaded_df = create_literal_df(
            self.warehouse.spark, map(asdict, batches), _LOADED_BATCH_SCHEMA
        )
        targets = sorted({batch.target_tbl_name for batch in batches})
        control_df = self.control_rows().filter(is_in("target_tbl_name", targets))
        updated_df = record_loads(control_df, loaded_df, self.feed, self.run)
        return self.warehouse.write(self.feed.control, updated_df.coalesce(1))

    def transaction_for(
        self, batches: Sequence[Batch], control_folders: Sequence[str]
    ) -> Transaction:
        """Start a transaction marking ``batches`` loaded, using folders from ``write_control``."""
        table = self.feed.control
        targets = {batch.target_tbl_name for batch in batches}
        published = self.warehouse.folders_of(table)
        retained = [
            folder
            for folder in published
            if get_partition_value(table, folder) not in targets
        ]
        updated = [
            folder
            for folder in control_folders
            if get_partition_value(table, folder) in targets
        ]
        return self.warehouse.transaction().point(table, [*retained, *updated])
