"""Trial runs of the streaming jobs. Each streams a table's files into a branch, then stops."""

from pyspark.sql import DataFrame, SparkSession

from batchwright.functions.text import fold
from batchwright.lookups.members import Members, read_fact_with_names
from batchwright.operators.partitions import repartition_if_small
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.feed import BATCH_DATE
from batchwright.plans.run import TRIAL_RUN, Run
from batchwright.plans.tables import EXECUTION_LOG, LINEAGE_COLUMNS, Table
from batchwright.sources.warehouse import open_branch, open_tables
from batchwright.streaming.current_state import CurrentStateStream
from batchwright.streaming.monitors import (
    OVERDUE_LOADS,
    ArrivalMonitor,
    OverdueLoadMonitor,
)
from batchwright.streaming.runner import StreamJob, replay_table
from batchwright.streaming.validation import ValidationStream


def stream_validate_extract(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct extract row's validation result from the accepted and quarantine tables."""
    branch = open_branch(spark, location, only=[APPLICATIONS.extract])
    job = ValidationStream(branch, APPLICATIONS)
    _run_stream_to_completion(job, location, APPLICATIONS.extract)
    result_expr = "coalesce(reason, 'ACCEPTED') AS verdict"
    return job.routed().selectExpr("row_id", BATCH_DATE, result_expr, "bad_columns")


def stream_latest_applications(spark: SparkSession, location: str) -> DataFrame:
    """Return the current status, update date and base pay of every application in the stream."""
    detail_columns = ["job_app_update_date", "job_offr_base_amt_local"]
    status_column = "job_offr_stat_typ_name"
    branch = open_branch(spark, location, only=[APPLICATIONS.extract])
    job = CurrentStateStream(branch, APPLICATIONS, [status_column, *detail_columns])
    _run_stream_to_completion(job, location, APPLICATIONS.extract, spread=True)
    return branch.read(job.table).selectExpr(
        APPLICATIONS.match_key,
        "row_id",
        BATCH_DATE,
        f"{fold(status_column)} AS status",
        *detail_columns,
        "array_min(listed_in) AS first_batch",
        "CAST(size(listed_in) AS bigint) AS batches",
    )


def stream_batch_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Return total and invalid row counts per batch and arrival hour."""
    branch = open_branch(spark, location, only=[APPLICATIONS.extract])
    job = ArrivalMonitor(branch, APPLICATIONS)
    _run_stream_to_completion(job, location, APPLICATIONS.extract, spread=True)
    return job.warehouse.read(job.table)


def stream_overdue_loads(spark: SparkSession, location: str) -> DataFrame:
    """Return an alert for each logged load that did not end within 15 minutes of starting."""
    job = OverdueLoadMonitor(open_branch(spark, location, only=[EXECUTION_LOG]))
    _run_stream_to_completion(job, location, EXECUTION_LOG)
    return job.warehouse.read(OVERDUE_LOADS)


def _run_stream_to_completion(
    job: StreamJob, location: str, table: Table, spread: bool = False
) -> None:
    """Stream all of a table's files through a job.

    ``spread`` repartitions small inputs, which helps jobs with heavy work before the first shuffle.
    """
    source = open_tables(job.warehouse.spark, location)
    if (stream_df := replay_table(source, table)) is not None:
        job.drain(
            repartition_if_small(stream_df, source.read(table)) if spread else stream_df
        )
