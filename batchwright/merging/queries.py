"""Comparisons of application extracts, and dry runs of full-extract merges on a branch."""

from pyspark.sql import DataFrame, SparkSession

from batchwright.merging import history
from batchwright.merging.comparison import MergeComparison
from batchwright.merging.upsert import upsert_extract
from batchwright.operators.conform import conform, get_latest_valid_rows
from batchwright.operators.control import batch_calendar
from batchwright.operators.merge import DEFAULT_MERGE_POLICY, MergePolicy
from batchwright.operators.versions import diff_batches
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.feed import BATCH_DATE
from batchwright.plans.run import TRIAL_RUN, Run
from batchwright.plans.tables import CONTROL, LINEAGE_COLUMNS, Table
from batchwright.sources.warehouse import open_branch, open_tables, read_table

_RECENCY_COLUMN = "job_app_update_date"


def match_on_key(spark: SparkSession, location: str) -> DataFrame:
    """Classify applications as new, changed, unchanged or absent from every extract."""
    return MergeComparison(open_tables(spark, location), APPLICATIONS).key_states()


def detect_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return column-level differences between the extracts and the stored applications."""
    return MergeComparison(open_tables(spark, location), APPLICATIONS).column_changes()


def count_merge_actions(spark: SparkSession, location: str) -> DataFrame:
    """Count the inserts, updates and stale updates each batch would produce if merged now."""
    return MergeComparison(open_tables(spark, location), APPLICATIONS).batch_counts(
        _RECENCY_COLUMN
    )


def verify_loaded_rows(spark: SparkSession, location: str) -> DataFrame:
    """Find applications that are missing or differ from extract rows marked as loaded."""
    tables = open_tables(spark, location)
    return MergeComparison(tables, APPLICATIONS).unreflected_rows(tables.read(CONTROL))


def merge_upsert(spark: SparkSession, location: str, run: Run = TRIAL_RUN) -> DataFrame:
    """Return the applications after upserting the latest valid row for each."""
    return _merge_on_branch(spark, location, run, DEFAULT_MERGE_POLICY)


def merge_null_safe(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Return the applications after a null-safe merge that preserves creation audit columns."""
    return _merge_on_branch(
        spark, location, run, MergePolicy(null_safe=True, keep_created=True)
    )


def merge_newer_only(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Return the applications after a merge that never overwrites a more recently modified row."""
    return _merge_on_branch(spark, location, run, MergePolicy(recency=_RECENCY_COLUMN))


def merge_change_feed(spark: SparkSession, location: str) -> DataFrame:
    """Publish the applications that a merge would insert or update, for downstream consumers."""
    branch = open_branch(spark, location)
    changes = MergeComparison(branch, APPLICATIONS).change_feed()
    return branch.replace(Table.like(changes, "job_app_changes"), changes)


def application_history(spark: SparkSession, location: str) -> DataFrame:
    """Publish an SCD Type 2 history table with one version per change to each application."""
    branch = open_branch(spark, location)
    versions = history.build_version_history(
        branch.read(APPLICATIONS.extract), APPLICATIONS
    )
    return branch.replace(Table.like(versions, "job_app_history"), versions)


def batch_diff(spark: SparkSession, location: str) -> DataFrame:
    """Return the applications each extract added, removed or changed, with the changed columns."""
    extract = read_table(spark, location, APPLICATIONS.extract)
    latest = get_latest_valid_rows(
        conform(extract, APPLICATIONS), APPLICATIONS, per_batch=True
    )
    return diff_batches(latest, batch_calendar(extract), APPLICATIONS)


def status_as_of_batches(spark: SparkSession, location: str) -> DataFrame:
    """Count applications in, entering and leaving each offer status as of every extract date."""
    extract = read_table(spark, location, APPLICATIONS.extract)
    counts = history.state_counts(
        extract, APPLICATIONS, APPLICATIONS.field_from("rar_status")
    )
    return counts.toDF(BATCH_DATE, "status", "applications", "entered", "departed")


def link_candidate_ids(spark: SparkSession, location: str) -> DataFrame:
    """Resolve candidate ids to the same person when they are linked by a shared application."""
    extract = read_table(spark, location, APPLICATIONS.extract)
    id_groups = history.group_linked_ids(
        extract, APPLICATIONS, APPLICATIONS.field_from("candidate_id")
    )
    return id_groups.toDF("cand_key", "person_key", "person_ids")


def _merge_on_branch(
    spark: SparkSession, location: str, run: Run, policy: MergePolicy
) -> DataFrame:
    branch = open_branch(spark, location)
    upsert_extract(branch, APPLICATIONS, run, policy)
    return branch.read(APPLICATIONS.fact).drop(*LINEAGE_COLUMNS)
