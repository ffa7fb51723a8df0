"""Operational reports for monitoring loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from batchwright.monitoring import batches, runs
from batchwright.operators.control import reconcile_counts
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.run import TRIAL_RUN
from batchwright.plans.tables import CONTROL, EXECUTION_LOG
from batchwright.sources.warehouse import open_tables, read_table

_TRIAL_DAY = TRIAL_RUN.time.date()


def profile_batches(spark: SparkSession, location: str) -> DataFrame:
    """Return row counts and arrival times for each staged application batch."""
    extract = read_table(spark, location, APPLICATIONS.extract)
    profiles = batches.batch_profiles(extract, APPLICATIONS)
    return profiles.withColumnRenamed("distinct_keys", "applications")


def reconcile_control_counts(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the control table's row counts with the actual counts in staging."""
    tables = open_tables(spark, location)
    return reconcile_counts(
        tables.read(APPLICATIONS.extract), tables.read(CONTROL), APPLICATIONS
    )


def load_freshness(
    spark: SparkSession, location: str, today: date = _TRIAL_DAY
) -> DataFrame:
    """Return each feed's lag behind ``today``, longest batch gap and mean load latency."""
    return batches.feed_freshness(read_table(spark, location, CONTROL), today)


def control_log_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Return loads logged as complete but missing from the control table, and vice versa."""
    tables = open_tables(spark, location)
    return batches.find_unmatched_loads(
        tables.read(CONTROL), tables.read(EXECUTION_LOG)
    )


def step_durations(spark: SparkSession, location: str) -> DataFrame:
    """Return every load step with its duration, including steps that never ended."""
    return runs.compute_step_durations(read_table(spark, location, EXECUTION_LOG))


def load_run_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Return every load run with its attempt number, outcome and row counts."""
    return runs.summarize_load_runs(read_table(spark, location, EXECUTION_LOG))


def failure_recovery(spark: SparkSession, location: str) -> DataFrame:
    """Group each task's consecutive failures into incidents and report the time to recovery."""
    return runs.find_incidents(read_table(spark, location, EXECUTION_LOG))
