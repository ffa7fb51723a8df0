"""Entry points for the fact load. Each one discovers the batches it needs to process."""

from datetime import date

from batchwright.functions.sql_text import literal
from batchwright.loads.batches import Batch, Batches, BatchRejected, FactLoadResult
from batchwright.loads.fact_load import load_strictly, load_tolerantly
from batchwright.loads.job import LoadJob
from batchwright.operators.control import filter_fact_control, flag_for_reload

BATCHES_PER_COMMIT = 50


def load_next_batch(job: LoadJob) -> FactLoadResult | None:
    """Load the oldest pending batch in strict mode, or return None without writing if there is none.

    Raises ``BatchRejected`` after logging a validation failure; the batch then stays pending.
    """
    batches = job.find_batches()
    return (
        load_strictly(job, batches.pending_for_fact[0], batches)
        if batches.pending_for_fact
        else None
    )


def catch_up(job: LoadJob) -> list[FactLoadResult]:
    """Load pending batches in strict mode, oldest first, until one fails; the rest are WAITING.

    Each batch commits separately, so a rerun resumes at the first uncommitted batch.
    """
    batches = job.find_batches()
    results: list[FactLoadResult] = []
    for batch in batches.pending_for_fact:
        if results and results[-1].outcome != "LOADED":
            results.append(
                FactLoadResult(batch.src_file_date, batch.batch_rows, "WAITING")
            )
        else:
            results.append(attempt(job, batch, batches))
    return results


def load_backlog(
    job: LoadJob, batches_per_commit: int = BATCHES_PER_COMMIT
) -> list[FactLoadResult]:
    """Load all pending batches in tolerant mode, quarantining rows that cannot be merged.

    Each commit runs a single merge. The result does not depend on ``batches_per_commit``.
    """
    batches = job.find_batches()
    pending = batches.pending_for_fact
    results: list[FactLoadResult] = []
    for start in range(0, len(pending), batches_per_commit):
        results += load_tolerantly(
            job, pending[start : start + batches_per_commit], batches
        )
    return results


def reprocess(job: LoadJob, batch_date: date) -> list[FactLoadResult]:
    """Flag a loaded date, then reload all flagged batches in strict mode, continuing on failure.

    Reloaded values overwrite newer ones. A failed batch stays flagged.
    """
    control_df = job.control_rows()
    if (
        filter_fact_control(control_df, job.feed)
        .filter(f"src_file_date = {literal(batch_date)}")
        .isEmpty()
    ):
        raise LookupError(f"{job.feed.fact_name} has never loaded {batch_date}")
    job.warehouse.replace(
        job.feed.control, flag_for_reload(control_df, job.feed, batch_date)
    )
    batches = job.find_batches()
    return [
        attempt(job, batch, batches)
        for batch in batches.of_fact
        if batch.reason == "FLAGGED"
    ]


def attempt(job: LoadJob, batch: Batch, batches: Batches) -> FactLoadResult:
    """Load a batch in strict mode, reporting a rejection as FAILED. Other errors propagate."""
    try:
        return load_strictly(job, batch, batches)
    except BatchRejected as exc:
        return FactLoadResult(
            batch.src_file_date, batch.batch_rows, "FAILED", error=str(exc)
        )
