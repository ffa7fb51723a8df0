"""Queries for each cleaning stage of the application extract. Writes go only to a branch."""

from pyspark.sql import DataFrame, SparkSession

from batchwright.functions.registry import register_sql_functions
from batchwright.operators.conform import (
    clean_columns,
    find_key_violations,
    read_fields,
)
from batchwright.operators.partitions import repartition_if_small
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.feed import BATCH_DATE
from batchwright.sources.warehouse import open_branch, read_table
from batchwright.staging import tables

_REFERRING_MANAGERS_SQL = """
    WITH named AS (
        SELECT employee_id(reports_to_manager) AS manager, employee_id(referred_by) AS referrer
        FROM {extract}
        WHERE clean_blank(application_id) IS NOT NULL
    )
    SELECT emp_id,
           count_if(manages) AS managed_rows,
           count_if(NOT manages) AS referred_rows,
           count_if(manages AND manager = referrer) AS own_referrals
    FROM named LATERAL VIEW stack(2, manager, true, referrer, false) AS emp_id, manages
    WHERE emp_id IS NOT NULL
    GROUP BY emp_id
    HAVING managed_rows > 0 AND referred_rows > 0
"""


def clean_blanks(spark: SparkSession, location: str) -> DataFrame:
    """Trim every text column in the extract and convert blanks to nulls."""
    return clean_columns(
        _extract(spark, location), [f.source for f in APPLICATIONS.fields]
    )


def conform_text_and_codes(spark: SparkSession, location: str) -> DataFrame:
    """Truncate identifiers to their widths and conform currency codes to three characters."""
    return read_fields(
        _extract(spark, location), APPLICATIONS.fields_of_kind("text", "code")
    )


def conform_dates(spark: SparkSession, location: str) -> DataFrame:
    """Parse each extract row's mixed-format dates and count the invalid values."""
    extract_df = repartition_if_small(_extract(spark, location))
    return read_fields(extract_df, APPLICATIONS.fields_of_kind("date"))


def conform_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Parse each extract row's integers and offer amounts exactly and count the invalid values."""
    return read_fields(
        _extract(spark, location), APPLICATIONS.fields_of_kind("integer", "decimal")
    )


def conform_money(spark: SparkSession, location: str) -> DataFrame:
    """Parse each extract row's allowances, which may contain currency symbols and commas."""
    return read_fields(_extract(spark, location), APPLICATIONS.fields_of_kind("money"))


def conform_flags(spark: SparkSession, location: str) -> DataFrame:
    """Convert each extract row's yes/no columns to 1, 0 or null."""
    return read_fields(_extract(spark, location), APPLICATIONS.fields_of_kind("flag"))


def extract_employee_ids(spark: SparkSession, location: str) -> DataFrame:
    """Extract each row's manager and referrer ids from free text."""
    return read_fields(
        _extract(spark, location), APPLICATIONS.fields_of_kind("employee")
    )


def sql_cleaning_functions(spark: SparkSession, location: str) -> DataFrame:
    """Find employees who both manage and refer applications, using the SQL cleaning functions."""
    register_sql_functions(spark, ["clean_blank", "employee_id"])
    return spark.sql(_REFERRING_MANAGERS_SQL, extract=_extract(spark, location))


def check_merge_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the blank and duplicate application keys that would fail a batch's strict load."""
    key = APPLICATIONS.match_key
    keys_df = _extract(spark, location).selectExpr(
        BATCH_DATE, "row_id", f"{APPLICATIONS.match_value} AS {key}"
    )
    return find_key_violations(keys_df, key)


def conversion_errors(spark: SparkSession, location: str) -> DataFrame:
    """Return every date, integer and offer amount in the extract that fails strict parsing."""
    return tables.write_conversion_errors(open_branch(spark, location), APPLICATIONS)


def deduplicate_extract(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate each batch, keeping the last raw row to arrive for each application."""
    return tables.write_deduplicated_extract(open_branch(spark, location), APPLICATIONS)


def stage_typed_extract(spark: SparkSession, location: str) -> DataFrame:
    """Return valid extract rows in the application table's schema, with system and lookup ids."""
    typed_df, _ = tables.write_typed_extract(open_branch(spark, location), APPLICATIONS)
    return typed_df


def _extract(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, APPLICATIONS.extract)
