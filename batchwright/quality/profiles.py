"""Exact per-batch profiles of an extract. All rows are counted, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.functions.sql_text import isolate_codegen, stack
from batchwright.functions.text import clean, fold
from batchwright.operators.control import batch_calendar
from batchwright.operators.grouping import aggregate, value_counts
from batchwright.operators.partitions import repartition_if_small
from batchwright.plans.feed import BATCH_DATE, Category, Feed, Field

_PROFILE_KEY = [BATCH_DATE, "column_name"]


def column_profiles(extract: DataFrame, feed: Feed) -> DataFrame:
    """Compute null, blank, padded and distinct counts and the maximum length per text column."""
    columns = {field.source: field.source for field in feed.fields}
    counts = value_counts(
        repartition_if_small(extract), [BATCH_DATE], columns, "column_name"
    )
    return aggregate(
        counts.selectExpr("*", f"{clean('value')} AS cleaned"),
        _PROFILE_KEY,
        row_count="sum(row_count)",
        null_values="sum(IF(value IS NULL, row_count, 0))",
        empty_values="sum(IF(value IS NOT NULL AND cleaned IS NULL, row_count, 0))",
        padded_values="sum(IF(value != cleaned, row_count, 0))",
        distinct_values="count(DISTINCT cleaned)",
        max_length="coalesce(max(length(cleaned)), 0)",
    )


def find_silent_losses(extract: DataFrame, feed: Feed) -> DataFrame:
    """Summarize the values that each non-strict column's rule truncates or parses to null."""
    lenient_fields = [
        f for f in feed.fields if not f.rule.strict and not isinstance(f, Category)
    ]
    losses = repartition_if_small(extract).selectExpr(
        f"{isolate_codegen(BATCH_DATE)} AS {BATCH_DATE}",
        *(f"{_lost_text_expr(field)} AS {field.source}" for field in lenient_fields),
    )
    return aggregate(
        value_counts(
            losses,
            [BATCH_DATE],
            {f.source: f.source for f in lenient_fields},
            "column_name",
        ),
        _PROFILE_KEY,
        non_blank="sum(IF(value IS NOT NULL, row_count, 0))",
        lost="sum(IF(value != '', row_count, 0))",
        commonest_lost="min_by(value, struct(-row_count, value)) FILTER (WHERE value != '')",
    )


def compute_category_drift(extract: DataFrame, feed: Feed) -> DataFrame:
    """Measure each category's drift from the previous batch, as total variation distance."""
    columns = {category.lookup: category.source for category in feed.categories}
    counts = value_counts(extract, [BATCH_DATE], columns, "lookup")
    calendar = F.broadcast(batch_calendar(extract))
    # Emit each count twice: as the current value for its batch and as the baseline for the next.
    stack_rows = [(BATCH_DATE, "row_count", "0L"), ("next_date", "0L", "row_count")]
    stacked = counts.join(calendar, BATCH_DATE).selectExpr(
        "lookup",
        f"{fold('value')} AS name_key",
        stack(["compared_in", "newer", "older"], stack_rows),
    )
    name_counts = aggregate(
        stacked,
        ["lookup", "compared_in", "name_key"],
        newer="sum(newer)",
        older="sum(older)",
    )
    compared = name_counts.withColumnRenamed("compared_in", BATCH_DATE).join(
        calendar, BATCH_DATE
    )
    return aggregate(
        compared.filter("previous_date IS NOT NULL"),
        ["lookup", BATCH_DATE],
        names_added="count_if(name_key != '' AND older = 0)",
        names_gone="count_if(name_key != '' AND newer = 0)",
        distance="least(sum(abs(newer / batch_rows - older / previous_rows)) / 2, 1D)",
    )


def _lost_text_expr(field: Field) -> str:
    """Build SQL returning the trimmed text if parsing is lossy, '' if not, and null if blank."""
    trimmed = f"trim({field.source})"
    width = field.rule.width
    is_lossy = f"length({trimmed}) > {width}" if width else f"{field.value} IS NULL"
    return f"CASE WHEN {trimmed} != '' THEN IF({is_lossy}, {trimmed}, '') END"
