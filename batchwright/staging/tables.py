"""Jobs that build staging tables from the raw extract, each partitioned by extract date."""

from dataclasses import replace

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import literal
from batchwright.functions.text import is_filled
from batchwright.lookups.members import with_lookup_ids
from batchwright.operators.conform import bad_values, conform, get_rejected_rows
from batchwright.operators.grouping import get_latest_rows
from batchwright.operators.partitions import repartition_if_small
from batchwright.operators.source_systems import resolve_home_source
from batchwright.plans.feed import ARRIVAL_ORDER, BATCH_DATE, Feed
from batchwright.plans.tables import SOURCE_REGISTRY, Table
from batchwright.sources.scratch import Scratch
from batchwright.sources.warehouse import Warehouse


def write_typed_extract(
    warehouse: Warehouse, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows in the fact table's schema and the rest as rejects; return both tables.

    Both are written in one pass. Lookup tables are not updated, so an unknown name gets a null id.
    """
    home_source = resolve_home_source(warehouse.read(SOURCE_REGISTRY), feed)
    conformed_df = conform(warehouse.read(feed.extract), feed, keep_rejected=True)
    with Scratch(warehouse.spark, "members") as scratch:
        df = with_lookup_ids(conformed_df, warehouse, feed, scratch).selectExpr(
            "*", *home_source.columns
        )
        typed_df = df.select(
            "row_id", BATCH_DATE, *feed.key_columns, *feed.attribute_types
        )
        rejects_df = df.select(*ARRIVAL_ORDER, "rejected", "bad_columns")
        typed_table = _define_date_partitioned_table(feed, "typed", typed_df)
        rejects_table = replace(
            _define_date_partitioned_table(feed, "rejects", rejects_df),
            owner=typed_table.name,
        )
        route_expr = f"IF(rejected IS NULL, {literal(typed_table.name)}, {literal(rejects_table.name)})"
        transaction = (
            warehouse.transaction().point(typed_table, []).point(rejects_table, [])
        )
        transaction.append_routed([typed_table, rejects_table], df, route_expr).commit()
    return warehouse.read(typed_table), get_rejected_rows(
        warehouse.read(rejects_table), feed
    )


def write_deduplicated_extract(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Write the last raw row to arrive per batch and key, with its ``dropped_rows`` count."""
    extract_df = repartition_if_small(warehouse.read(feed.extract)).filter(
        is_filled(feed.key.source)
    )
    keyed_df = extract_df.selectExpr("*", f"{feed.match_value} AS {feed.match_key}")
    latest_df = get_latest_rows(
        keyed_df,
        [feed.match_key, BATCH_DATE],
        ARRIVAL_ORDER,
        dropped_rows="count(*) - 1",
    ).selectExpr(feed.match_key, *extract_df.columns, "dropped_rows")
    return warehouse.replace(
        _define_date_partitioned_table(feed, "deduplicated", latest_df), latest_df
    )


def write_conversion_errors(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Write every value that fails strict parsing, so that all can be corrected at once."""
    errors_df = bad_values(repartition_if_small(warehouse.read(feed.extract)), feed)
    return warehouse.replace(
        _define_date_partitioned_table(feed, "errors", errors_df), errors_df
    )


def _define_date_partitioned_table(feed: Feed, suffix: str, df: DataFrame) -> Table:
    return Table.like(df, f"{feed.extract_name}_{suffix}", partitioned_by=BATCH_DATE)
