"""Tests for personal data erasure, using fictional customers named in the orders' note column."""

import pyarrow.parquet as pq
import pytest

from batchwright.loads.backlog import load_backlog
from batchwright.loads.drill import SimulatedCrash
from batchwright.loads.erasure import erase
from batchwright.loads.job import LoadJob
from batchwright.merging.replica import Replica
from batchwright.plans.run import TRIAL_RUN
from batchwright.sources.warehouse import Warehouse
from tests.support.made_up import DATED_ORDERS as FEED
from tests.support.made_up import (
    FEB,
    JAN,
    MAR,
    make_extract_row,
    land,
    create_warehouse,
    make_stored_order,
)
from tests.support.results import values

STAGED_ROWS = [
    *[make_extract_row(1, JAN, order_no="renamed", note="Ann")] * 2,
    make_extract_row(2, FEB, order_no="RENAMED", note="Ann's alias"),
    make_extract_row(3, FEB, order_no=" ", note=" ann "),
    make_extract_row(4, FEB, order_no=" ", note="Bob"),
    make_extract_row(5, MAR, order_no="stays", note="Bob"),
]
STORED_ROWS = [
    make_stored_order("old", note="ANN"),
    make_stored_order("renamed", sys_id=9, note="Cy"),
]


def erase_ann(warehouse, name="Ann"):
    requests_df = warehouse.spark.createDataFrame(
        [(name,), (" ",), (None,)], ["customer id"]
    )
    return values(erase(warehouse, FEED, FEED.field_from("note"), requests_df), "*")


def test_erased_rows_are_purged_from_all_warehouse_files(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path, FEED, orders=STORED_ROWS)
    replica = Replica(warehouse, Warehouse.create(spark, str(tmp_path / "copy")), FEED)
    replica.copy_fact()
    land(warehouse, FEED, STAGED_ROWS)
    load_backlog(LoadJob(warehouse, FEED, TRIAL_RUN), batches_per_commit=2)
    march_folder = warehouse.folders_of(FEED.extract)[-1]

    assert erase_ann(warehouse) == [
        ("", 1, 1, 1, 0),
        ("OLD", 1, 0, 0, 1),
        ("RENAMED", 1, 3, 2, 1),
    ]
    assert values(warehouse.read(FEED.extract), "row_id") == [(4,), (5,)]
    assert values(warehouse.read(FEED.fact), "order_id", "sys_id") == [
        ("renamed", 9),
        ("stays", 4),
    ]
    assert values(warehouse.read(FEED.quarantine), "row_id") == [(4,)]
    assert (
        march_folder in warehouse.folders_of(FEED.extract)
        and warehouse.unused_folders() == []
    )
    for file in (tmp_path / "warehouse").rglob("*.parquet"):
        notes = {row.get("note") for row in pq.ParquetFile(file).read().to_pylist()}
        assert notes <= {None, "Bob", "Cy"}, file
    assert pq.read_table(tmp_path / "given" / "orders.parquet").num_rows == len(
        STORED_ROWS
    )

    assert replica.catch_up() == 3 and replica.differences().isEmpty()
    assert erase_ann(warehouse) == []


def test_rerun_after_crash_between_table_commits_returns_same_receipt(spark, tmp_path):
    class CrashOnFactCommitWarehouse(Warehouse):
        def publish(self, owner, changed, marks):
            if owner == FEED.fact_name:
                raise SimulatedCrash
            super().publish(owner, changed, marks)

    # Only the staged rows link this order to Ann.
    orders = [make_stored_order("renamed", note="Ann's alias")]
    root = create_warehouse(
        spark, tmp_path, FEED, orders=orders, order_extract=STAGED_ROWS
    ).root.path
    with pytest.raises(SimulatedCrash):
        erase_ann(CrashOnFactCommitWarehouse(spark, root))
    warehouse = Warehouse(spark, root)
    assert (
        warehouse.read(FEED.extract).count(),
        warehouse.read(FEED.fact).count(),
    ) == (2, 1)
    with pytest.raises(ValueError, match="must be rerun"):
        erase_ann(warehouse, "Bob")
    assert erase_ann(warehouse) == [("", 1, 1, 1, 0), ("RENAMED", 1, 3, 2, 1)]
    assert warehouse.read(FEED.fact).isEmpty()
