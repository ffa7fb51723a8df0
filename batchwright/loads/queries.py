"""Dry runs of the load jobs. Each runs on a branch of the tables and returns the result."""

from contextlib import suppress
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from batchwright.functions.sql_text import literal
from batchwright.loads import backlog
from batchwright.loads.batches import BatchRejected, FactLoadResult
from batchwright.loads.by_name import (
    load_catalog_tables,
    query_target_states,
    trial_databases,
)
from batchwright.loads.drill import (
    simulate_lookup_failure,
    simulate_crash_and_restart,
    simulate_crash_before_logging,
)
from batchwright.loads.execution_log import task_name
from batchwright.loads.job import LoadJob
from batchwright.loads.lookup_load import load_lookups
from batchwright.loads.partition_report import report_partition_changes
from batchwright.lookups.members import Members, by_name, read_fact_with_names
from batchwright.merging.change_feed import get_last_commit, read_images
from batchwright.merging.replica import Replica
from batchwright.merging.upsert import repartition_fact
from batchwright.monitoring.batches import target_totals
from batchwright.operators.control import filter_fact_control, get_pending_loads
from batchwright.operators.grouping import aggregate
from batchwright.plans.applications import APPLICATIONS, REQUISITIONS
from batchwright.plans.feed import BATCH_DATE
from batchwright.plans.run import TRIAL_RUN, Run
from batchwright.plans.tables import (
    AUDIT_COLUMNS,
    CONTROL,
    EXECUTION_LOG,
    LINEAGE_COLUMNS,
    SOURCE_REGISTRY,
)
from batchwright.session import run_concurrently, wide_steps_unfused
from batchwright.sources.inline import create_literal_df
from batchwright.sources.scratch import Scratch
from batchwright.sources.warehouse import Warehouse, open_branch, open_tables


def pending_batches(spark: SparkSession, location: str) -> DataFrame:
    """Return the pending batches for each target, with the reason and load order."""
    tables = open_tables(spark, location)
    return get_pending_loads(
        tables.read(APPLICATIONS.extract), tables.read(CONTROL), APPLICATIONS
    )


def batch_scan(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw rows of the oldest pending applications batch, which would load next."""
    job = _create_trial_job(spark, location, TRIAL_RUN)
    next_batches = job.find_batches().pending_for_fact[:1]
    return job.staged_rows([batch.src_file_date for batch in next_batches])


def merge_control(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Mark all pending batches as loaded without loading them, and return the control table."""
    job = _create_trial_job(spark, location, run)
    if pending := [
        batch for batch in job.find_batches().of_all_targets if batch.reason
    ]:
        job.transaction_for(pending, job.write_control(pending)).commit()
    return job.warehouse.read(CONTROL)


def load_applications(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load the next batch in strict mode and return the applications with ids resolved to names.

    A rejected batch leaves the applications unchanged.
    """
    job = _create_trial_job(spark, location, run)
    with suppress(BatchRejected):
        backlog.load_next_batch(job)
    return read_fact_with_names(job.warehouse, APPLICATIONS).drop(*LINEAGE_COLUMNS)


def write_execution_log(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Return the events logged by a strict load of the next batch, including its lookup loads."""
    job = _create_trial_job(spark, location, run)
    with suppress(BatchRejected):
        backlog.load_next_batch(job)
    return job.log.read_back()


def record_failure(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Attempt a strict load of the latest batch and return each target's logged outcome."""
    job = _create_trial_job(spark, location, run)
    batches = job.find_batches()
    if batches.of_fact:
        backlog.attempt(job, batches.of_fact[-1], batches)
    task_summary_df = aggregate(
        job.log.read_back().filter("event_name != 'START'"),
        ["task_name"],
        rows_added="max(records_inserted) FILTER (WHERE event_step = 'LOAD')",
        committed="bool_or(event_step = 'CONTROL' AND event_name = 'END')",
        last_event="max(event_name) FILTER (WHERE event_step = 'LOAD')",
        error_step="max(event_step) FILTER (WHERE event_name = 'ERROR')",
        message="max(message) FILTER (WHERE event_name = 'FAILED')",
    )
    targets = [{"target": t, "task_name": task_name(t)} for t in APPLICATIONS.targets]
    return (
        create_literal_df(
            spark, targets if batches.of_fact else [], "target string, task_name string"
        )
        .join(task_summary_df, "task_name", "left")
        .drop("task_name")
        .fillna({"rows_added": 0, "committed": False})
    )


def load_pending_batches(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load pending batches in strict mode until one fails, and return each batch's outcome."""
    job = _create_trial_job(spark, location, run)
    return _join_control_rows(job, backlog.catch_up(job)).selectExpr(
        "src_file_date",
        "outcome",
        "batch_rows",
        "inserted",
        "updated",
        "inserted + updated AS affected",
        "src_tbl_rec_cnt",
    )


def reprocess_batch(
    spark: SparkSession,
    location: str,
    batch_date: date | None = None,
    run: Run = TRIAL_RUN,
) -> DataFrame:
    """Reprocess ``batch_date`` (default: oldest loaded batch) and return each reload's outcome."""
    job = _create_trial_job(spark, location, run)
    if batch_date is None:
        loaded_batches = (
            batch for batch in job.find_batches().of_fact if batch.reason != "NEW"
        )
        batch_date = min(
            (batch.src_file_date for batch in loaded_batches), default=None
        )
    return _join_control_rows(
        job, backlog.reprocess(job, batch_date) if batch_date else []
    ).selectExpr(
        "src_file_date",
        "outcome",
        "coalesce(inserted, 0) AS inserted",
        "coalesce(updated, 0) AS updated",
        "src_tbl_rec_cnt",
        "reprocess_flag",
    )


def restart_after_stop(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Return the visible table state before a load, after a pre-commit crash, and after a rerun."""
    root = open_branch(spark, location).root.path
    phases_df = simulate_crash_and_restart(
        spark, root, APPLICATIONS, run, "job_offr_base_amt_local"
    )
    return phases_df.withColumnsRenamed(
        {"fact_rows": "job_app_rows", "amount_total": "base_total"}
    )


def deliver_log_after_stop(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Compare the log with the control table after a post-commit crash and after recovery."""
    return simulate_crash_before_logging(
        spark, open_branch(spark, location).root.path, APPLICATIONS, run
    )


def trace_lookup_failure(
    spark: SparkSession,
    location: str,
    lookup: str = "job_app_sub_src_ref_typ",
    run: Run = TRIAL_RUN,
) -> DataFrame:
    """Return each target's outcome when one lookup fails during the next load, and on the rerun."""
    return simulate_lookup_failure(
        spark, open_branch(spark, location).root.path, APPLICATIONS, run, lookup
    )


def load_feeds_concurrently(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load two feeds concurrently and return each target's control and log totals."""
    branch = open_branch(spark, location)
    applications_job, requisitions_job = (
        LoadJob(Warehouse(spark, branch.root.path), feed, run)
        for feed in (APPLICATIONS, REQUISITIONS)
    )
    with suppress(BatchRejected):
        run_concurrently(
            spark,
            lambda: load_lookups(requisitions_job),
            lambda: backlog.load_next_batch(applications_job),
        )
    branch.refresh()
    return target_totals(branch.read(CONTROL), branch.read(EXECUTION_LOG), run.time)


def load_with_quarantine(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load the backlog in tolerant mode and return the applications with ids resolved to names."""
    job = _create_trial_job(spark, location, run)
    backlog.load_backlog(job)
    return read_fact_with_names(job.warehouse, APPLICATIONS).drop(*LINEAGE_COLUMNS)


def load_changed_partitions(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Report the rows changed and written per pending batch, source system and creation month."""
    job = _create_trial_job(spark, location, run)
    repartition_fact(job.warehouse, APPLICATIONS)
    changes_df = report_partition_changes(job, "job_offr_base_amt_local")
    return changes_df.withColumnsRenamed(
        {"month": "create_month", "total": "base_total"}
    )


def replicate_applications(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load the backlog, sync a replica from the change feed, and return the CDC row images."""
    job = _create_trial_job(spark, location, run)
    source = job.warehouse
    downstream = Warehouse.create(spark, Scratch(spark, "replica").path)
    start_commit = get_last_commit(source, APPLICATIONS)
    replica = Replica(source, downstream, APPLICATIONS)
    replica.copy_fact()
    backlog.load_backlog(job, batches_per_commit=1)
    replica.catch_up()
    with wide_steps_unfused(spark):
        if not replica.differences().isEmpty():
            raise RuntimeError("the replica differs from the applications")
    columns = [
        column for column in APPLICATIONS.fact.columns if column not in LINEAGE_COLUMNS
    ]
    images_df = read_images(source, APPLICATIONS, start_commit).select(
        "src_file_date", "image", *columns
    )
    return by_name(images_df, source, APPLICATIONS)


def load_named_tables(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Return each target's state, as queried through SQL, after each strict cross-database load."""
    states = []
    with trial_databases(open_tables(spark, location), APPLICATIONS) as databases:
        for result in load_catalog_tables(spark, APPLICATIONS, *databases, run):
            states_df = query_target_states(
                spark, APPLICATIONS, *databases, result.src_file_date, run
            )
            states += [row.asDict() for row in states_df.collect()]
    ddl = """src_file_date date, target string, table_rows bigint, stamped_rows bigint,
             src_tbl_rec_cnt bigint, pending boolean, loads_ended bigint"""
    return create_literal_df(spark, states, ddl)


def account_for_rows(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Reconcile each pending batch's merged, duplicate and quarantined rows in a tolerant load."""
    job = _create_trial_job(spark, location, run)
    loaded_df = job.staged_rows(
        [result.src_file_date for result in backlog.load_backlog(job)]
    )
    batch_counts_df = aggregate(
        loaded_df,
        [BATCH_DATE],
        batch_rows="count(*)",
        copies="count(*) - count(DISTINCT row_id)",
    )
    quarantine_counts_df = aggregate(
        job.warehouse.read(APPLICATIONS.quarantine).filter(
            f"quarantined_at = {literal(run.time)}"
        ),
        [BATCH_DATE],
        blank_keys="count_if(reason = 'BLANK_KEY')",
        bad_rows="count_if(reason = 'BAD_VALUE')",
        superseded="count_if(reason = 'SUPERSEDED')",
    )
    merged_expr = "batch_rows - copies - blank_keys - bad_rows - superseded AS merged"
    return (
        batch_counts_df.join(quarantine_counts_df, BATCH_DATE, "left")
        .fillna(0)
        .selectExpr("*", merged_expr)
    )


def rebuild_applications(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Return the applications after a full backfill from the retained extracts alone."""
    branch = open_branch(spark, location, only=[APPLICATIONS.extract, SOURCE_REGISTRY])
    backlog.load_backlog(LoadJob(branch, APPLICATIONS, run))
    return read_fact_with_names(branch, APPLICATIONS).drop(*AUDIT_COLUMNS)


def refresh_lookups(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Refresh all lookups in one job and return the staged and inserted counts per batch."""
    job = _create_trial_job(spark, location, run)
    ddl = (
        "lookup string, src_file_date date, names_staged bigint, names_inserted bigint"
    )
    results_df = create_literal_df(spark, map(asdict, load_lookups(job)), ddl)
    control_counts_df = job.control_rows().selectExpr(
        "lower(target_tbl_name) AS lookup", "src_file_date", "src_tbl_rec_cnt"
    )
    return results_df.join(control_counts_df, ["lookup", "src_file_date"])


def load_offer_status(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load pending batches into the offer status lookup and return it."""
    return _load_one_lookup(
        _create_trial_job(spark, location, run), "job_offr_stat_typ"
    )


def load_relocation_policy(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load pending batches into the relocation policy lookup and return it."""
    return _load_one_lookup(_create_trial_job(spark, location, run), "reloc_policy_typ")


def load_disposition_reason(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load pending batches into the disposition reason lookup and return it."""
    return _load_one_lookup(
        _create_trial_job(spark, location, run), "dispostn_reasn_typ"
    )


def load_source_type(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load pending batches into the application source lookup and return it."""
    return _load_one_lookup(
        _create_trial_job(spark, location, run), "job_app_src_ref_typ"
    )


def load_sub_source_type(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load pending batches into the free-text, high-cardinality sub-source lookup and return it."""
    return _load_one_lookup(
        _create_trial_job(spark, location, run), "job_app_sub_src_ref_typ"
    )


def load_referral_type(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load pending batches into the referral type lookup and return it."""
    return _load_one_lookup(
        _create_trial_job(spark, location, run), "job_app_src_refrl_typ"
    )


def load_decline_reason(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Load pending batches into the offer decline reason lookup and return it."""
    return _load_one_lookup(
        _create_trial_job(spark, location, run), "job_offr_decln_reasn_typ"
    )


def _create_trial_job(spark: SparkSession, location: str, run: Run) -> LoadJob:
    return LoadJob(open_branch(spark, location), APPLICATIONS, run)


def _load_one_lookup(job: LoadJob, lookup: str) -> DataFrame:
    """Load a lookup and return one row per normalized name.

    ``added_from`` is the batch that inserted the name, or null if it already existed.
    """
    categories = [job.feed.category(lookup)]
    source_batch_exprs = [
        f"IF(member_id BETWEEN {result.last_id - result.names_inserted + 1} AND {result.last_id}, "
        f"{literal(result.src_file_date)}, NULL)"
        for result in load_lookups(job, categories)
    ]
    names_df = aggregate(
        Members.read(job.warehouse, categories).rows,
        ["name_key"],
        members="count(*)",
        member_id="min(member_id)",
        member_name="min_by(member_name, member_id)",
    )
    added_from_expr = (
        f"coalesce({', '.join([*source_batch_exprs, 'CAST(NULL AS date)'])})"
    )
    return names_df.selectExpr("*", f"{added_from_expr} AS added_from")


def _join_control_rows(job: LoadJob, results: list[FactLoadResult]) -> DataFrame:
    ddl = "src_file_date date, outcome string, batch_rows bigint, inserted bigint, updated bigint"
    outcomes_df = create_literal_df(job.warehouse.spark, map(asdict, results), ddl)
    control_df = filter_fact_control(job.control_rows(), job.feed)
    return outcomes_df.join(control_df, "src_file_date", "left")
