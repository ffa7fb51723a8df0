"""Reports and exports for recruiters and recruiting analysts."""

from pyspark.sql import DataFrame, SparkSession

from batchwright.lookups.members import Members
from batchwright.operators.conform import fill_nulls
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.run import TRIAL_RUN, Run
from batchwright.reports import recruiting
from batchwright.reports.export import export_applications
from batchwright.reports.requisitions import SUMMARY, load_with_summary
from batchwright.sources.warehouse import open_branch, open_tables, read_table


def hiring_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Count applications reaching each stage, screening to acceptance, by month and source type."""
    return recruiting.build_funnel(
        _read_fact_with_lookup_names(spark, location, "job_app_src_ref_typ")
    )


def offer_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Summarize offer outcomes, decline reasons and time to decision by month."""
    return recruiting.summarize_offer_outcomes(
        _read_fact_with_lookup_names(spark, location, "job_offr_decln_reasn_typ")
    )


def offer_compensation(spark: SparkSession, location: str) -> DataFrame:
    """Summarize offered pay per currency and job. Totals are exact and never mix currencies."""
    return recruiting.summarize_compensation(
        read_table(spark, location, APPLICATIONS.fact)
    )


def top_referrers(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten employees whose referrals led to the most hires in each year."""
    return recruiting.rank_top_referrers(read_table(spark, location, APPLICATIONS.fact))


def open_offers_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Count the offers sent, closed and still open on each calendar day."""
    return recruiting.daily_open_offers(read_table(spark, location, APPLICATIONS.fact))


def fill_defaults(spark: SparkSession, location: str) -> DataFrame:
    """Fill application nulls with '', 1900-01-01 or 0, for consumers that cannot handle nulls."""
    column_types = APPLICATIONS.attribute_types
    fact = read_table(spark, location, APPLICATIONS.fact)
    return fill_nulls(
        fact.selectExpr(*APPLICATIONS.key_columns, *column_types), column_types
    )


def export_application_view(spark: SparkSession, location: str) -> DataFrame:
    """Export the applications on a branch, with ids resolved to names, and read the result back."""
    return export_applications(open_branch(spark, location))


def maintain_requisition_summary(
    spark: SparkSession, location: str, run: Run = TRIAL_RUN
) -> DataFrame:
    """Return applications, offers, hires and time to fill per requisition, updated on each load."""
    branch = open_branch(spark, location)
    load_with_summary(branch, run)
    return branch.read(SUMMARY)


def _read_fact_with_lookup_names(
    spark: SparkSession, location: str, lookup: str
) -> DataFrame:
    tables = open_tables(spark, location)
    members = Members.read(tables, [APPLICATIONS.category(lookup)])
    return members.with_names(tables.read(APPLICATIONS.fact), folded=True)
