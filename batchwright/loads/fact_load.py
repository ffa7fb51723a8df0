"""Fact table load: update the lookups, cast the rows, upsert them and record the batch.

A *strict* load takes one batch and rejects it entirely if any row is invalid. A *tolerant* load
takes any number of batches, upserts the latest valid row per key in each batch, and quarantines the
rest. In both modes the lookups commit first, so their new members persist if a later step fails.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from batchwright.functions.sql_text import literal
from batchwright.loads.batches import Batch, Batches, FactLoadResult, LookupLoadResult
from batchwright.loads.corrections import Overlay
from batchwright.loads.execution_log import Counts, task_name
from batchwright.loads.job import LoadJob
from batchwright.loads.lookup_load import lookup_loads
from batchwright.loads.staged_batches import StagedBatches
from batchwright.lookups.members import with_lookup_ids
from batchwright.merging.change_feed import write_images
from batchwright.merging.upsert import FactMerge
from batchwright.operators.conform import replace_columns
from batchwright.plans.feed import BATCH_DATE
from batchwright.session import SparkThreadPool, wide_steps_unfused
from batchwright.sources.scratch import Scratch
from batchwright.sources.warehouse import Transaction

BatchCounts = dict[Batch, Counts]


def load_strictly(job: LoadJob, batch: Batch, found: Batches) -> FactLoadResult:
    """Load one batch. Raises ``BatchRejected`` for an invalid value or a blank or duplicate key."""
    return FactLoad(job, [batch], found).run(strict=True)[0]


def load_tolerantly(
    job: LoadJob, batches: Sequence[Batch], found: Batches
) -> list[FactLoadResult]:
    """Load batches in a single merge, equivalent to loading them sequentially, oldest first."""
    return FactLoad(job, batches, found).run()


class FactLoad:
    """Loads a set of batches into the fact table in a single commit."""

    scratch: Scratch

    def __init__(self, job: LoadJob, batches: Sequence[Batch], found: Batches):
        self.job = job
        self.feed = job.feed
        self.warehouse = job.warehouse
        self.batches = batches
        self.dates = [batch.src_file_date for batch in batches]
        # Load the same dates into the lookups so that none lags behind the fact table.
        self.for_lookups = [
            b for b in found.pending_for_lookups if b.src_file_date in self.dates
        ]
        self._gains: list[LookupLoadResult] = []
        self._overlay: Overlay | None = None

    def run(self, strict: bool = False) -> list[FactLoadResult]:
        job = self.job
        batches = self.batches
        spark = self.warehouse.spark
        with (
            wide_steps_unfused(spark),
            Scratch(spark, "staged") as self.scratch,
            SparkThreadPool(spark) as pool,
            job.log.load(batches) as totals,
        ):
            # Casting and the control rows do not depend on the lookups, so run them concurrently.
            stage_future = pool.submit(self.stage)
            control_future = pool.submit(job.write_control, batches)
            merge = FactMerge(self.warehouse, self.feed, job.run)
            self._call_lookup_loads()

            with job.log.step("STAGE", batches) as counts:
                staged = stage_future.result()
                if strict:
                    staged.reject_bad_values()
                counts.update({batch: Counts(batch.batch_rows) for batch in batches})

            with job.log.step("MERGE", batches) as counts:
                job.log.flush()
                if strict:
                    staged.reject_unusable_keys()
                quarantine_future = pool.submit(self._write_quarantine, staged)
                image_folders = self.merge(merge, staged, counts)
                transaction = job.transaction_for(batches, control_future.result())
                self.prepare(transaction, staged)
                transaction.add(self.feed.quarantine, quarantine_future.result)
                merge.apply(transaction, image_folders)
                transaction.write()
                self.finish(transaction, image_folders)

            job.log.commit(transaction, counts)
            totals.update(counts)
        return [
            FactLoadResult(
                batch_date,
                batch.batch_rows,
                "LOADED",
                n.records_inserted,
                n.records_updated,
            )
            for batch_date, (batch, n) in zip(self.dates, totals.items(), strict=True)
        ]

    def stage(self) -> StagedBatches:
        """Cast the staged rows, first applying corrections to rows released from quarantine."""
        raw_df = self.job.staged_rows(self.dates)
        self._overlay = Overlay.find(
            self.warehouse, self.feed, raw_df, self.dates, self.scratch
        )
        corrected_df = self._overlay.applied_to(raw_df) if self._overlay else raw_df
        return StagedBatches(corrected_df, self.feed, self.scratch)

    def rows_for_lookups(self) -> DataFrame | None:
        """Return the raw rows to scan for lookup names, or None to scan the full batches."""
        return None

    def set_aside(self, staged: StagedBatches) -> DataFrame | None:
        """Return the rows to quarantine in this commit, if any."""
        rejected_df = staged.set_aside()
        quarantine_df = (
            None if rejected_df is None else self.as_quarantined(rejected_df)
        )
        return (
            self._overlay.carried_into(quarantine_df)
            if self._overlay
            else quarantine_df
        )

    def merge(
        self, merge: FactMerge, staged: StagedBatches, counts: BatchCounts
    ) -> list[str]:
        """Write the merge's change images, populate ``counts`` and return the image folders."""
        source_df = self.with_ids(staged.latest)
        target_df = merge.matching(staged.keys)
        images_df, get_counts = self.counting(
            merge.images(source_df, target_df, len(self.batches) > 1)
        )
        image_folders = write_images(self.warehouse, self.feed, images_df)
        counts.update(get_counts())
        return image_folders

    def prepare(self, transaction: Transaction, staged: StagedBatches) -> None:
        """Drop the batches' existing quarantine rows so that a reload replaces them."""
        transaction.drop_dates(self.feed.quarantine, self.dates)

    def finish(self, transaction: Transaction, image_folders: Sequence[str]) -> None:
        """Run the pre-commit hooks that update derived tables after the fact table is written."""
        for hook in self.job.followers if image_folders else ():
            hook(transaction, self.warehouse.scan(self.feed.images, image_folders))
        transaction.write()

    def with_ids(self, conformed_df: DataFrame) -> DataFrame:
        """Add lookup ids, using NULL for members first added by a batch later than the row's."""
        id_exprs = {}
        for category in self.feed.categories:
            is_added_later = " OR ".join(
                f"({BATCH_DATE} < {literal(result.src_file_date)} "
                f"AND {category.target} > {result.last_id - result.names_inserted})"
                for result in self._gains
                if result.lookup == category.lookup and result.names_inserted
            )
            if is_added_later:
                id_exprs[category.target] = (
                    f"IF({is_added_later}, NULL, {category.target})"
                )
        enriched_df = with_lookup_ids(
            conformed_df, self.warehouse, self.feed, self.scratch
        )
        return replace_columns(enriched_df, id_exprs)

    def as_quarantined(self, rejected_df: DataFrame) -> DataFrame:
        """Conform raw rows and their rejection reasons to the quarantine schema, as unreleased."""
        timestamped_df = rejected_df.selectExpr(
            "*", f"{literal(self.job.run.time)} AS quarantined_at"
        )
        input_columns = set(timestamped_df.columns)
        schema = self.feed.quarantine.columns
        return timestamped_df.selectExpr(
            *(
                c if c in input_columns else f"CAST(NULL AS {dtype}) AS {c}"
                for c, dtype in schema.items()
            )
        )

    def counting(
        self, images_df: DataFrame
    ) -> tuple[DataFrame, Callable[[], BatchCounts]]:
        """Return the observed images and a callable that gets per-batch counts after the write.

        Metrics are collected in the write stage, where Spark counts a retried task only once.
        """
        observation = Observation()
        indexed_batches = list(enumerate(self.batches))
        count_exprs = [
            f"count_if(image = '{image}' AND src_file_date = {literal(batch.src_file_date)}) "
            f"AS {image}_{index}"
            for index, batch in indexed_batches
            for image in ("INSERT", "UPDATE_AFTER")
        ]

        def get_counts() -> BatchCounts:
            metrics = observation.get
            return {
                b: Counts.merged(metrics[f"INSERT_{i}"], metrics[f"UPDATE_AFTER_{i}"])
                for i, b in indexed_batches
            }

        return images_df.observe(observation, *map(F.expr, count_exprs)), get_counts

    def _call_lookup_loads(self) -> None:
        with lookup_loads(self.job, self.for_lookups, self.rows_for_lookups()) as loads:
            for category in self.feed.categories:
                step = f"CALL {task_name(category.table.control_name)}"
                with self.job.log.step(step, self.batches):
                    self._gains += loads.load(category)

    def _write_quarantine(self, staged: StagedBatches) -> list[str]:
        quarantine_df = self.set_aside(staged)
        return (
            []
            if quarantine_df is None
            else self.warehouse.write(self.feed.quarantine, quarantine_df)
        )
