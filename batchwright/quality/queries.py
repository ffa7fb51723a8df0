"""Data quality reports on the application extract and the application table."""

from pyspark.sql import DataFrame, SparkSession

from batchwright.plans.applications import APPLICATIONS
from batchwright.quality import plausibility, profiles, sketches
from batchwright.sources.warehouse import open_branch, read_table

# Expected order of the application lifecycle dates, as (earlier, later) column pairs.
DATE_ORDER = [
    ("job_app_create_date", "job_offr_extend_date"),
    ("job_offr_extend_date", "job_offr_sent_date"),
    ("job_offr_sent_date", "job_offr_accpt_date"),
    ("job_offr_sent_date", "job_offr_decln_date"),
    ("job_offr_accpt_date", "job_offr_rescind_date"),
    ("job_offr_accpt_date", "expect_start_date"),
]

KEY_COLUMNS = ["application_id", "candidate_id", "req_id", "source_referring_value"]


def column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile nulls, blanks, padding, distinct values and length per text column and batch."""
    return profiles.column_profiles(
        read_table(spark, location, APPLICATIONS.extract), APPLICATIONS
    )


def silent_value_losses(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the values that a load silently truncates or parses to null."""
    return profiles.find_silent_losses(
        read_table(spark, location, APPLICATIONS.extract), APPLICATIONS
    )


def category_drift(spark: SparkSession, location: str) -> DataFrame:
    """Measure the drift in each category's distribution between consecutive extracts."""
    return profiles.compute_category_drift(
        read_table(spark, location, APPLICATIONS.extract), APPLICATIONS
    )


def approx_distinct_keys(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the distinct count of each of ``KEY_COLUMNS``, per batch and cumulatively."""
    stored_sketches = sketches.store_sketches(
        open_branch(spark, location), APPLICATIONS, KEY_COLUMNS
    )
    return sketches.estimate_distinct_counts(stored_sketches)


def approx_offer_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate quantiles of offered base pay per batch and currency, to detect drift early."""
    quantiles = sketches.amount_quantiles(
        read_table(spark, location, APPLICATIONS.extract),
        APPLICATIONS.field_from("offer_base"),
        APPLICATIONS.field_from("offer_currency"),
    )
    return quantiles.withColumnRenamed("amounts", "offers")


def frequent_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find hot keys: values in at least 1% of the extract's rows, which would skew joins."""
    extract = read_table(spark, location, APPLICATIONS.extract)
    hot_keys = sketches.heavy_hitters(extract, [*KEY_COLUMNS, "job_profile_id"])
    return hot_keys.toDF("column_name", "value_key", "estimated_rows")


def date_order_violations(spark: SparkSession, location: str) -> DataFrame:
    """Find stored applications whose lifecycle dates are out of order."""
    fact = read_table(spark, location, APPLICATIONS.fact)
    return plausibility.find_out_of_order_dates(
        fact, APPLICATIONS.key_columns, DATE_ORDER
    )


def offer_amount_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Find base pay far enough from its job and currency's median to suggest a unit error."""
    return plausibility.find_amount_outliers(
        read_table(spark, location, APPLICATIONS.fact),
        APPLICATIONS.key_columns,
        amount="job_offr_base_amt_local",
        peers=["job_code", "job_offr_sal_currn_code"],
    )
