"""Lookup table load: insert new names from pending batches and record those batches as loaded."""

from collections.abc import Iterator, Sequence
from concurrent.futures import Executor, Future
from contextlib import contextmanager

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import is_in, literal
from batchwright.loads.batches import Batch, LookupLoadResult
from batchwright.loads.execution_log import Counts
from batchwright.loads.job import LoadJob
from batchwright.lookups.growth import StagedNames, extract_category_names
from batchwright.lookups.members import Members
from batchwright.plans.feed import BATCH_DATE, Category
from batchwright.session import SparkThreadPool
from batchwright.sources.scratch import Scratch


def load_lookups(
    job: LoadJob,
    categories: Sequence[Category] | None = None,
    max_batches: int | None = None,
) -> list[LookupLoadResult]:
    """Load the pending batches of each selected lookup (all lookups by default).

    ``max_batches`` limits each lookup to its oldest pending batches. If no batches are pending,
    nothing is written, including log events.
    """
    categories_by_target = {
        c.table.control_name: c for c in categories or job.feed.categories
    }
    pending = job.find_batches(list(categories_by_target)).pending_for_lookups
    batches = []
    for target in categories_by_target:
        batches += [batch for batch in pending if batch.target_tbl_name == target][
            :max_batches
        ]
    with lookup_loads(job, batches) as loads:
        return [
            result
            for category in categories_by_target.values()
            for result in loads.load(category)
        ]


@contextmanager
def lookup_loads(
    job: LoadJob, batches: Sequence[Batch], rows: DataFrame | None = None
) -> Iterator["LookupLoads"]:
    """Set up loads for any mix of lookups and dates, from ``rows`` if given, else from staging."""
    spark = job.warehouse.spark
    if rows is None:
        rows = job.staged_rows(sorted({batch.src_file_date for batch in batches}))
    with Scratch(spark, "names") as scratch, SparkThreadPool(spark) as pool:
        yield LookupLoads(job, batches, rows, scratch, pool)


class LookupLoads:
    """Loads, logs and commits lookups one at a time, sharing a single scan of staging.

    Background threads find and write new members concurrently, without publishing them. Any delay
    or failure is logged under the affected lookup's own steps.
    """

    def __init__(
        self,
        job: LoadJob,
        batches: Sequence[Batch],
        rows: DataFrame,
        scratch: Scratch,
        pool: Executor,
    ):
        self._job, self._scratch = job, scratch
        self._batches = {
            category: category_batches
            for category in job.feed.categories
            if (
                category_batches := [
                    b
                    for b in batches
                    if b.target_tbl_name == category.table.control_name
                ]
            )
        }
        if batches:
            names_future = pool.submit(self._scan, rows)
            self._control = pool.submit(job.write_control, batches)
            self._staged = {
                c: pool.submit(self._compare, c, names_future) for c in self._batches
            }
            self._written = {c: pool.submit(self._write, c) for c in self._batches}

    def load(self, category: Category) -> list[LookupLoadResult]:
        """Load a lookup's batches in one commit, equivalent to sequential loads, oldest first."""
        job = self._job
        batches = self._batches.get(category)
        if not batches:
            return []
        with job.log.load(batches) as totals:
            with job.log.step("STAGE", batches) as counts:
                staged = self._staged[category].result()
                results = {
                    batch: _build_lookup_result(staged, category.lookup, batch)
                    for batch in batches
                }
                counts.update(
                    {b: Counts(result.names_staged) for b, result in results.items()}
                )
            with job.log.step("MERGE", batches) as counts:
                transaction = job.transaction_for(batches, self._control.result())
                transaction.add(category.table, self._written[category].result).write()
                counts.update(
                    {b: Counts.merged(r.names_inserted) for b, r in results.items()}
                )
            job.log.commit(transaction, counts)
            totals.update(counts)
        return list(results.values())

    def _scan(self, rows: DataFrame) -> DataFrame:
        return self._scratch.store(extract_category_names(rows, list(self._batches)))

    def _compare(
        self, category: Category, names_future: Future[DataFrame]
    ) -> StagedNames:
        is_pending = is_in(
            BATCH_DATE, (b.src_file_date for b in self._batches[category])
        )
        names_df = names_future.result().filter(
            f"lookup = {literal(category.lookup)} AND {is_pending}"
        )
        return StagedNames(names_df, Members.read(self._job.warehouse, [category]))

    def _write(self, category: Category) -> list[str]:
        staged = self._staged[category].result()
        job = self._job
        if not staged.growing:
            return []
        new_members_df = staged.new_members(category, job.run, self._scratch)
        return job.warehouse.write(category.table, new_members_df)


def _build_lookup_result(
    staged: StagedNames, lookup: str, batch: Batch
) -> LookupLoadResult:
    batch_date = batch.src_file_date
    counts = staged.counts(lookup, batch_date)
    return LookupLoadResult(
        lookup,
        batch_date,
        counts.staged,
        counts.inserted,
        staged.last_id(lookup, batch_date),
    )
