"""Helpers for building small test tables. Columns omitted from a row default to null."""

from dataclasses import replace
from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from batchwright.plans import rules
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.feed import Category, Feed, Field
from batchwright.plans.tables import (
    CONTROL,
    EXECUTION_LOG,
    LINEAGE_COLUMNS,
    SOURCE_REGISTRY,
    Table,
)
from batchwright.sources.inline import create_literal_df
from batchwright.sources.landing import stage_rows
from batchwright.sources.warehouse import Warehouse, open_tables

JAN, FEB, MAR, APR, MAY, JUN = (date(2024, month, 1) for month in range(1, 7))

OLD_AUDIT_VALUES = {
    "etl_create_datetm": datetime(2023, 1, 1),
    "etl_create_emp_login_name": "creator",
    "etl_update_datetm": datetime(2023, 6, 1),
    "etl_update_emp_login_name": "updater",
}

# A minimal second feed that keeps tests readable and shows that the loads are feed-agnostic.
ORDERS = Feed(
    extract_name="order_extract",
    fact_name="orders",
    key=Field("order_no", "order_id", rules.text(10)),
    match_key="order_key",
    system_columns=("sys_id", "sub_sys_id"),
    system_names=("Shop", "Web"),
    attributes=(
        Category("status", "status_id", lookup="statuses"),
        Field("total", "amount", rules.DECIMAL),
        Field("gift", "is_gift", rules.FLAG),
        Field("note", "note", rules.text(20)),
    ),
)

# A variant of ORDERS with an order date, partitioned by the month of that date.
DATED_ORDERS = replace(
    ORDERS,
    attributes=(*ORDERS.attributes[1:], Field("placed", "placed_on", rules.DATE)),
    aged_by="placed_on",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
}


def write_table(path: Path, table: Table, rows: list[dict]) -> None:
    columns = {
        c: _ARROW_TYPES[t] for c, t in table.columns.items() if c not in LINEAGE_COLUMNS
    }
    assert all(
        set(row) <= set(columns) for row in rows
    ), f"unknown column for {table.name}"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(columns)), path)


def write_tables(folder: Path, feed: Feed = APPLICATIONS, **rows: list[dict]) -> str:
    """Write all of a feed's tables as Parquet files.

    Tables default to empty, except the source registry, which defaults to one row with the
    feed's own system and subsystem IDs (4, 1).
    """
    folder.mkdir(exist_ok=True)
    rows.setdefault(SOURCE_REGISTRY.name, [system(4, 1, *feed.system_names)])
    lookups = [category.table for category in feed.categories]
    for table in [
        feed.extract,
        feed.fact,
        *lookups,
        SOURCE_REGISTRY,
        CONTROL,
        EXECUTION_LOG,
    ]:
        write_table(folder / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def create_warehouse(
    spark, folder: Path, feed: Feed = ORDERS, **rows: list[dict]
) -> Warehouse:
    input_tables = open_tables(spark, write_tables(folder / "given", feed, **rows))
    return Warehouse.create(spark, str(folder / "warehouse"), input_tables)


def land(warehouse: Warehouse, feed: Feed, rows: list[dict]) -> None:
    transaction = warehouse.transaction()
    stage_rows(
        transaction, feed, create_literal_df(warehouse.spark, rows, feed.extract.ddl)
    )
    transaction.commit()


def system(system_id: int, subsystem_id: int, name: str, subsystem_name: str) -> dict:
    return dict(
        zip(
            SOURCE_REGISTRY.columns,
            (system_id, subsystem_id, name, subsystem_name),
            strict=True,
        )
    )


def arrival(day: date) -> datetime:
    return datetime.combine(day, time(3))


def make_extract_row(row_id: int, day: date, **overrides) -> dict:
    return {
        "row_id": row_id,
        "source_extracted_date": day,
        "loaded_at": arrival(day),
        **overrides,
    }


def make_stored_order(order_id: str, **overrides) -> dict:
    return {
        "order_id": order_id,
        "sys_id": 4,
        "sub_sys_id": 1,
        **OLD_AUDIT_VALUES,
        **overrides,
    }


def members(lookup: str, names_by_id: dict[int, str]) -> list[dict]:
    return [
        {f"{lookup}_id": i, f"{lookup}_name": name, **OLD_AUDIT_VALUES}
        for i, name in names_by_id.items()
    ]


def make_control_row(target: str, source: str, day: date, **overrides) -> dict:
    """Build a control row that marks all of a batch's on-time records as loaded."""
    return {
        "target_tbl_name": target,
        "src_tbl_name": source,
        "src_file_date": day,
        "target_tbl_load_datetm": datetime.combine(day, time(5)),
        "src_tbl_load_datetm": arrival(day),
        "src_tbl_rec_cnt": 1,
        "reprocess_flag": 0,
        **overrides,
    }


def make_log_event(log_id: int, name: str, at: datetime, **overrides) -> dict:
    defaults = {"task_name": "LOAD_ORDERS", "src_file_date": JAN, "event_step": "LOAD"}
    return {
        "log_id": log_id,
        "event_name": name,
        "event_time": at,
        **defaults,
        **overrides,
    }
