"""Reports on the application lookup tables, and dry runs of their repair jobs on a branch."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from batchwright.lookups import audit, repair
from batchwright.lookups.growth import (
    extract_category_names,
    find_first_occurrences,
    assign_new_ids,
)
from batchwright.lookups.members import Members
from batchwright.operators.conform import read_fields
from batchwright.operators.source_systems import rows_per_system
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.feed import Category
from batchwright.plans.run import TRIAL_RUN, Run
from batchwright.plans.tables import CONTROL, SOURCE_REGISTRY
from batchwright.sources.scratch import materialize
from batchwright.sources.warehouse import open_branch, open_tables


def resolve_source_system(
    spark: SparkSession,
    location: str,
    system_names: tuple[str, str] = APPLICATIONS.system_names,
) -> DataFrame:
    """Count applications per source system, registered or not, and flag the named system."""
    tables = open_tables(spark, location)
    feed = replace(APPLICATIONS, system_names=system_names)
    system_counts = rows_per_system(
        tables.read(feed.fact), tables.read(SOURCE_REGISTRY), feed
    )
    return system_counts.withColumnRenamed("fact_rows", "applications")


def lookup_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return each extract row's lookup ids and its count of unmatched names."""
    tables = open_tables(spark, location)
    categories = APPLICATIONS.categories
    names = read_fields(tables.read(APPLICATIONS.extract), categories)
    unmatched = (
        f"CAST({c.conformed} IS NOT NULL AND {c.target} IS NULL AS int)"
        for c in categories
    )
    with_ids = Members.read(tables, categories).with_ids(names)
    return with_ids.selectExpr(
        "row_id", *(c.target for c in categories), f"{' + '.join(unmatched)} AS unseen"
    )


def distinct_lookup_values(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct category names per batch and whether each exists in its lookup."""
    return audit.names_per_batch(
        *_read_names_and_members(spark, location, APPLICATIONS.categories)
    )


def assign_surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Assign consecutive, deterministic ids to extract names missing from their lookup."""
    names, members = _read_names_and_members(spark, location, APPLICATIONS.categories)
    new_names = materialize(find_first_occurrences(names, members).filter("is_new"))
    return assign_new_ids(new_names, members.last_ids)


def suggest_member_matches(spark: SparkSession, location: str) -> DataFrame:
    """Suggest a member within edit distance 2 of each unmatched name, to catch likely typos."""
    return audit.suggest_members(
        *_read_names_and_members(spark, location, APPLICATIONS.categories)
    )


def cluster_sub_source_names(spark: SparkSession, location: str) -> DataFrame:
    """Cluster free-text sub-source names by spelling and map each to its canonical name."""
    sub_source = APPLICATIONS.category("job_app_sub_src_ref_typ")
    return audit.cluster_spellings(
        *_read_names_and_members(spark, location, [sub_source])
    )


def lagging_lookups(spark: SparkSession, location: str) -> DataFrame:
    """Find batches where a lookup load lags the applications load, which causes null ids."""
    tables = open_tables(spark, location)
    members = Members.read(tables, APPLICATIONS.categories)
    extract = tables.read(APPLICATIONS.extract)
    return audit.find_lagging_loads(
        extract, tables.read(CONTROL), members, APPLICATIONS
    )


def lookup_integrity(spark: SparkSession, location: str) -> DataFrame:
    """Count applications per lookup id and classify it as dangling, duplicate, unused or used."""
    tables = open_tables(spark, location)
    members = Members.read(tables, APPLICATIONS.categories)
    usage = audit.member_usage(tables.read(APPLICATIONS.fact), members)
    return usage.withColumnRenamed("fact_rows", "applications")


def merge_duplicate_members(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Deduplicate members differing only in case or surrounding spaces; return the changed ids."""
    return repair.merge_twins(open_branch(spark, location), APPLICATIONS, run)


def repair_lookup_ids(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Backfill null and dangling ids from previously loaded extracts; return the repairs."""
    return repair.repair_ids(open_branch(spark, location), APPLICATIONS, run)


def _read_names_and_members(
    spark: SparkSession, location: str, categories: list[Category]
) -> tuple[DataFrame, Members]:
    tables = open_tables(spark, location)
    names = extract_category_names(tables.read(APPLICATIONS.extract), categories)
    return names, Members.read(tables, categories)
