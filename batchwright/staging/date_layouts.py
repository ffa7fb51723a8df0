"""Detect which batches and columns use day-first dates.

Parsed as month-first, a day-first 4/10/2024 silently becomes the wrong date, and only a day above
12 exposes the error. Values that are valid in exactly one of the two formats are therefore counted
per batch and column, and the majority format is used for all of that column's values in that batch.
"""

from pyspark.sql import DataFrame

from batchwright.functions.parsing import parse_date, swap_day_and_month
from batchwright.functions.sql_text import literal, stack
from batchwright.functions.text import clean
from batchwright.operators.grouping import aggregate
from batchwright.operators.partitions import repartition_if_small
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.plans.tables import Table
from batchwright.sources.warehouse import Warehouse

MONTH_FIRST = "MONTH_FIRST"
DAY_FIRST = "DAY_FIRST"

# Metrics computed over a column's values for each candidate date format.
_LAYOUT_METRICS = {
    "bad_values": "count(value) - count({day})",
    "future_dates": f"count_if({{day}} > {BATCH_DATE})",
    "first_date": "min({day})",
    "last_date": "max({day})",
}


def get_layouts_table(feed: Feed) -> Table:
    """Return the table definition for the output of ``detect_layouts``."""
    columns = {
        BATCH_DATE: "date",
        "column_name": "string",
        **dict.fromkeys(("month_first", "day_first", "ambiguous"), "bigint"),
        "layout": "string",
        **dict.fromkeys(("bad_values", "future_dates"), "bigint"),
        **dict.fromkeys(("first_date", "last_date"), "date"),
    }
    return Table(f"{feed.extract_name}_date_layouts", columns)


def detect_layouts(extract_df: DataFrame, feed: Feed) -> DataFrame:
    """Return format counts and the detected ``layout`` per batch and date column, even if blank.

    ``ambiguous`` counts values that parse to different dates in the two formats. A tie, including
    zero counts, defaults to MONTH_FIRST. The other metrics use the detected format. Both formats
    are aggregated in one scan, so the input rows are never shuffled or rescanned.
    """
    unpivot_pairs = [
        (literal(field.source), field.source) for field in feed.fields_of_kind("date")
    ]
    dates_df = repartition_if_small(
        extract_df.select(BATCH_DATE, *(column for _, column in unpivot_pairs))
    )
    unpivoted_df = dates_df.selectExpr(
        BATCH_DATE, stack(["column_name", "raw"], unpivot_pairs)
    )
    parsed_df = unpivoted_df.selectExpr(
        "*", f"{clean('raw')} AS value", f"{swap_day_and_month('value')} AS other"
    ).selectExpr(
        "*",
        f"{parse_date('value')} AS standing",
        f"IF(other = value, standing, {parse_date('other')}) AS swapped",
    )
    metrics_df = aggregate(
        parsed_df,
        [BATCH_DATE, "column_name"],
        month_first="count_if(standing IS NOT NULL AND swapped IS NULL)",
        day_first="count_if(standing IS NULL AND swapped IS NOT NULL)",
        ambiguous="count_if(standing != swapped)",
        **{
            f"{date_column}_{name}": expr_template.format(day=date_column)
            for date_column in ("standing", "swapped")
            for name, expr_template in _LAYOUT_METRICS.items()
        },
    )
    is_day_first = "day_first > month_first"
    return metrics_df.selectExpr(
        *metrics_df.columns[:5],
        f"IF({is_day_first}, '{DAY_FIRST}', '{MONTH_FIRST}') AS layout",
        *(
            f"IF({is_day_first}, swapped_{name}, standing_{name}) AS {name}"
            for name in _LAYOUT_METRICS
        ),
    )


def write_layouts(warehouse: Warehouse, extract_df: DataFrame, feed: Feed) -> DataFrame:
    """Detect and write an extract's date formats, and return the stored table."""
    return warehouse.replace(get_layouts_table(feed), detect_layouts(extract_df, feed))


def with_layouts(feed: Feed, layouts_df: DataFrame) -> Feed:
    """Return the feed configured with these date formats, for use in any load, stream or release."""
    day_first_df = layouts_df.filter(f"layout = '{DAY_FIRST}'")
    batches_df = aggregate(
        day_first_df, ["column_name"], days=f"sort_array(collect_set({BATCH_DATE}))"
    )
    return feed.reading_day_first(dict(batches_df.collect()))
