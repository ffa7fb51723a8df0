"""Tests for loading between two databases in the session catalog."""

import uuid

import pytest

from batchwright.loads.backlog import load_next_batch
from batchwright.loads.by_name import load_catalog_tables, trial_databases
from batchwright.loads.drill import SimulatedCrash
from batchwright.loads.job import LoadJob
from batchwright.plans.run import TRIAL_RUN
from batchwright.plans.tables import (
    CONTROL,
    EXECUTION_LOG,
    LINEAGE_COLUMNS,
    SOURCE_REGISTRY,
)
from batchwright.sources.inline import create_literal_df
from batchwright.sources.named import NamedWarehouse, TableValidationError
from batchwright.sources.warehouse import Warehouse
from tests.support import made_up
from tests.support.made_up import (
    FEB,
    JAN,
    MAR,
    ORDERS,
    make_extract_row,
    make_stored_order,
)
from tests.support.results import values


@pytest.fixture
def databases(spark, tmp_path):
    """Create staging and warehouse databases of managed tables. Staging uses ORC, not Parquet."""
    staging_db, warehouse_db = db_names = [
        f"{name}_{uuid.uuid4().hex}" for name in ("staging", "warehouse")
    ]
    for name in db_names:
        spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/the {name}'")
    rows_by_table = {
        ORDERS.fact: [make_stored_order("A")],
        ORDERS.category("statuses").table: [],
        SOURCE_REGISTRY: [made_up.system(4, 1, *ORDERS.system_names)],
        CONTROL: [made_up.make_control_row("OTHER", "FEED", JAN)],
        EXECUTION_LOG: [],
    }
    for table, rows in rows_by_table.items():
        seed_df = create_literal_df(spark, rows, table.ddl).drop(*LINEAGE_COLUMNS)
        seed_df.write.saveAsTable(f"{warehouse_db}.{table.name}")
    stage(
        spark,
        staging_db,
        make_extract_row(1, JAN, order_no="a", total="1", status="Paid"),
    )
    yield staging_db, warehouse_db
    for name in db_names:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def stage(spark, database, *rows):
    writer = create_literal_df(spark, rows, ORDERS.extract.ddl).write
    writer.saveAsTable(f"{database}.order_extract", "orc", "append")


def load(spark, databases):
    return [
        result.outcome
        for result in load_catalog_tables(spark, ORDERS, *databases, TRIAL_RUN)
    ]


def test_reader_in_another_session_sees_each_commit_and_no_failed_batch(
    spark, databases
):
    staging_db, warehouse_db = databases
    reader = spark.newSession()

    def read_state():
        end_events_df = reader.table(f"{warehouse_db}.etl_execution_log").filter(
            "task_name = 'LOAD_ORDERS' AND event_step = 'LOAD' AND event_name != 'START'"
        )
        return (
            values(reader.table(f"{warehouse_db}.orders"), "order_id", "amount"),
            values(reader.table(f"{warehouse_db}.statuses"), "statuses_name"),
            reader.table(f"{warehouse_db}.etl_control").count(),
            values(end_events_df, "event_name"),
        )

    original_dtypes = reader.table(f"{warehouse_db}.orders").dtypes
    assert read_state() == ([("A", None)], [], 1, [])
    assert load(spark, databases) == ["LOADED"]
    assert read_state() == ([("A", 1)], [("Paid",)], 3, [("END",)])

    new_rows = [
        make_extract_row(2, FEB, order_no="B"),
        make_extract_row(3, MAR, total="?", status="Lost"),
    ]
    stage(spark, staging_db, *new_rows)
    assert load(spark, databases) == ["LOADED", "FAILED"]
    end_events = [("END",), ("END",), ("FAILED",)]
    assert read_state() == (
        [("A", 1), ("B", None)],
        [("Lost",), ("Paid",)],
        6,
        end_events,
    )
    assert reader.table(f"{warehouse_db}.orders").dtypes == original_dtypes
    assert [table.name for table in spark.catalog.listTables(staging_db)] == [
        "order_extract"
    ]


@pytest.mark.parametrize("is_committed", [False, True])
def test_crashed_run_exposes_no_uncommitted_data_and_retry_syncs_catalog(
    spark, databases, monkeypatch, is_committed
):
    original_publish = Warehouse.publish

    def publish_with_crash(warehouse, owner, changed, marks):
        if is_committed or "orders" not in changed:
            original_publish(warehouse, owner, changed, marks)
        if "orders" in changed:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "publish", publish_with_crash)
        load(spark, databases)
    assert values(spark.table(f"{databases[1]}.orders"), "amount") == [(None,)]
    assert load(spark, databases) == ([] if is_committed else ["LOADED"])
    assert values(spark.table(f"{databases[1]}.orders"), "amount") == [(1,)]


def test_trial_databases_expose_loaded_warehouse_without_modifying_it(spark, tmp_path):
    source = made_up.create_warehouse(spark, tmp_path)
    made_up.land(
        source,
        ORDERS,
        [make_extract_row(d.month, d, order_no=str(d)) for d in (JAN, FEB)],
    )
    load_next_batch(LoadJob(source, ORDERS, TRIAL_RUN))
    with trial_databases(source, ORDERS) as db_names:
        assert load(spark, db_names) == ["LOADED"]
        assert spark.table(f"{db_names[1]}.orders").count() == 2
        log_df = spark.table(f"{db_names[1]}.etl_execution_log")
        assert log_df.count() == log_df.select("log_id").distinct().count() == 2 * 18
    assert not any(map(spark.catalog.databaseExists, db_names))
    assert Warehouse(spark, source.root.path).read(ORDERS.fact).count() == 1


def test_validation_reports_all_invalid_tables_before_any_write(
    spark, databases, tmp_path
):
    staging_db, warehouse_db = databases
    spark.sql(f"DROP TABLE {warehouse_db}.statuses")
    spark.sql(f"ALTER TABLE {warehouse_db}.orders ADD COLUMN precious int")
    spark.sql("SELECT 1L AS row_id").write.saveAsTable(
        f"{staging_db}.order_extract", mode="overwrite"
    )
    files = set(tmp_path.rglob("*"))
    tables = spark.catalog.listTables(warehouse_db)
    with pytest.raises(
        TableValidationError, match="lacks order_no.*statuses` does not.*lose precious"
    ):
        NamedWarehouse(spark, ORDERS, staging_db, warehouse_db)
    assert (set(tmp_path.rglob("*")), spark.catalog.listTables(warehouse_db)) == (
        files,
        tables,
    )
