"""Test that loads write only folders with changed rows and publish the changes to a change feed."""

from datetime import date
from decimal import Decimal

import pytest

from batchwright.loads.backlog import load_backlog, load_next_batch, reprocess
from batchwright.loads.drill import SimulatedCrash, CrashingWarehouse
from batchwright.loads.job import LoadJob
from batchwright.lookups.repair import merge_twins
from batchwright.merging.change_feed import (
    ChangeFeedExpired,
    expire_images,
    get_last_commit,
    read_images,
)
from batchwright.merging.replica import Replica
from batchwright.merging.upsert import FactMerge, repartition_fact
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.run import TRIAL_RUN
from batchwright.reports import requisitions
from batchwright.sources import segments
from batchwright.sources.warehouse import Warehouse, open_branch
from tests.support import made_up
from tests.support.made_up import DATED_ORDERS as FEED
from tests.support.made_up import (
    FEB,
    JAN,
    MAR,
    ORDERS,
    make_extract_row,
    create_warehouse,
    make_stored_order,
)
from tests.support.results import assert_same_rows, collect_dicts, values

STORED_ROWS = [
    make_stored_order("cold", placed_on=date(2022, 5, 9)),
    make_stored_order("warm", placed_on=date(2023, 11, 2), amount=Decimal(1)),
    make_stored_order("beside", placed_on=date(2023, 11, 30)),
    make_stored_order("mover", placed_on=date(2023, 12, 24)),
    make_stored_order("undated"),
    make_stored_order("warm", placed_on=date(2023, 11, 2), sys_id=9),
]
EXTRACT_ROWS = [
    make_extract_row(1, JAN, order_no="WARM", placed="2023-11-02", total="2"),
    make_extract_row(2, JAN, order_no="new", placed="2022-05-10"),
    make_extract_row(3, FEB, order_no="warm", placed="2023-11-02", total="2.0"),
    make_extract_row(4, FEB, order_no="mover", placed="2024-01-24"),
    make_extract_row(5, MAR, order_no="warm", placed="2023-11-02", total="3"),
    make_extract_row(6, MAR, order_no="NEW", placed="2022-05-10", total="4"),
]


@pytest.fixture
def job(spark, tmp_path):
    warehouse = create_warehouse(
        spark, tmp_path, FEED, orders=STORED_ROWS, order_extract=EXTRACT_ROWS
    )
    return LoadJob(warehouse, FEED, TRIAL_RUN)


def load_and_get_written_keys(job):
    existing_folders = set(job.warehouse.folders_of(FEED.fact))
    load_next_batch(job)
    new_folders = set(job.warehouse.folders_of(FEED.fact)) - existing_folders
    return [
        key
        for (key,) in values(
            job.warehouse.scan(FEED.fact, sorted(new_folders)), "order_id"
        )
    ]


def test_only_folders_with_changed_rows_are_fully_scanned_or_written(spark, job):
    repartition_fact(job.warehouse, FEED)
    assert load_and_get_written_keys(job) == ["beside", "new", "warm"]

    # On a branch, the fact table's folders span two warehouses.
    job = LoadJob(open_branch(spark, job.warehouse.root.path), FEED, TRIAL_RUN)
    assert load_and_get_written_keys(job) == ["mover"]
    assert not any(
        "2023-12" in folder for folder in job.warehouse.folders_of(FEED.fact)
    )
    assert load_and_get_written_keys(job) == ["beside", "new", "warm"]
    assert job.warehouse.read(FEED.fact).count() == 7
    keys_df = spark.sql("SELECT 'MOVER' AS order_key")
    assert (
        len(FactMerge(job.warehouse, FEED, TRIAL_RUN).stored(keys_df).inputFiles()) == 1
    )


def test_merge_selects_only_rows_matching_its_keys_without_duplicates(spark, job):
    repartition_fact(job.warehouse, FEED)
    keys_df = spark.sql(
        "SELECT explode(array('WARM', 'WARM', 'ABSENT', NULL)) AS order_key"
    )
    matched_df = FactMerge(job.warehouse, FEED, TRIAL_RUN).matching(keys_df)
    assert values(matched_df, "order_id", "amount") == [("warm", 1)]


def test_compacts_folders_appended_to_a_monthly_segment(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segments, "_MOST_ADDED_FOLDERS", 2)
    batch_dates = enumerate([JAN, FEB, MAR])
    rows = [
        make_extract_row(n, day, order_no=f"n{n}", placed="2022-05-01")
        for n, day in batch_dates
    ]
    warehouse = create_warehouse(
        spark, tmp_path, FEED, orders=STORED_ROWS[:1], order_extract=rows
    )
    repartition_fact(warehouse, FEED)
    job = LoadJob(warehouse, FEED, TRIAL_RUN)
    assert [load_and_get_written_keys(job) for _ in rows] == [
        ["n0"],
        ["n1"],
        ["n0", "n1", "n2"],
    ]
    assert len(warehouse.folders_of(FEED.fact)) == 2


@pytest.mark.parametrize("batches_per_commit", [1, 3])
def test_change_images_are_consistent_regardless_of_batches_per_commit(
    job, batches_per_commit
):
    load_backlog(job, batches_per_commit)
    columns = (
        "order_id",
        "src_file_date",
        "image",
        "amount",
        "etl_update_emp_login_name",
    )
    assert values(read_images(job.warehouse, FEED), *columns) == [
        ("mover", FEB, "UPDATE_AFTER", None, TRIAL_RUN.login),
        ("mover", FEB, "UPDATE_BEFORE", None, "updater"),
        ("new", JAN, "INSERT", None, TRIAL_RUN.login),
        ("new", MAR, "UPDATE_AFTER", 4, TRIAL_RUN.login),
        ("new", MAR, "UPDATE_BEFORE", None, TRIAL_RUN.login),
        ("warm", JAN, "UPDATE_AFTER", 2, TRIAL_RUN.login),
        ("warm", JAN, "UPDATE_BEFORE", 1, "updater"),
        ("warm", MAR, "UPDATE_AFTER", 3, TRIAL_RUN.login),
        ("warm", MAR, "UPDATE_BEFORE", 2, TRIAL_RUN.login),
    ]


def test_lagging_replica_resumes_using_only_the_change_feed(spark, tmp_path, job):
    source = job.warehouse
    replica_root = Warehouse.create(spark, str(tmp_path / "copy")).root.path

    def open_replica():
        return Replica(source, Warehouse(spark, replica_root), FEED)

    open_replica().copy_fact()
    with pytest.raises(SimulatedCrash):
        load_next_batch(
            LoadJob(CrashingWarehouse(spark, source.root.path, FEED), FEED, TRIAL_RUN)
        )
    source.refresh()
    assert open_replica().catch_up() == 0

    load_next_batch(job)
    january_snapshot = collect_dicts(source.read(FEED.fact))
    january_images = source.folders_of(FEED.images)
    load_backlog(job)
    reprocess(job, JAN)
    assert (
        source.folders_of(FEED.images)[:1] == january_images
        and get_last_commit(source, FEED) == 3
    )

    assert (replica := open_replica()).catch_up(max_commits=1) == 1
    assert_same_rows(
        collect_dicts(Warehouse(spark, replica_root).read(replica.table)),
        january_snapshot,
    )
    assert not replica.differences().isEmpty()
    assert [open_replica().catch_up(), open_replica().catch_up()] == [2, 0]
    assert open_replica().differences().isEmpty()

    expire_images(source, FEED, until=9)
    assert get_last_commit(source, FEED) == 3
    with pytest.raises(ChangeFeedExpired, match="2 to 2"):
        replica.catch_up()


def test_lookup_repairs_propagate_to_replica(spark, tmp_path):
    statuses = made_up.members("statuses", {1: "Paid", 2: "PAID "})
    orders = [
        make_stored_order("A", status_id=2),
        make_stored_order("A", sys_id=9, status_id=2),
    ]
    source = create_warehouse(
        spark, tmp_path, statuses=statuses, orders=[*orders, make_stored_order("B")]
    )
    replica = Replica(source, source, ORDERS)
    replica.copy_fact()
    merge_twins(source, ORDERS, TRIAL_RUN)
    assert read_images(source, ORDERS).count() == 4
    assert replica.catch_up() == 1 and replica.differences().isEmpty()


def test_summary_recomputes_only_requisitions_whose_earliest_date_was_removed(
    spark, tmp_path, monkeypatch
):
    def make_fact_row(key, requisition, day):
        key_values = dict(zip(APPLICATIONS.key_columns, (key, 4, 1), strict=True))
        return key_values | {
            "job_reqn_id": requisition,
            "job_app_create_date": date(2023, 1, day),
        }

    def make_source_row(row_id, key, day):
        raw_values = {
            "application_id": key,
            "req_id": "gains",
            "created_date_time": f"1/{day}/2023",
        }
        return make_extract_row(row_id, JAN, **raw_values)

    existing_rows = [
        ("a", "loses", 1),
        ("b", "loses", 2),
        ("c", "empties", 3),
        ("d", "rests", 4),
    ]
    warehouse = create_warehouse(
        spark,
        tmp_path,
        APPLICATIONS,
        job_app=[make_fact_row(*row) for row in existing_rows],
        job_app_extract=[make_source_row(1, "a", 1), make_source_row(2, "c", 3)],
    )
    original_summarize = requisitions.summarize_requisitions
    input_counts = []

    def summarize_spy(fact_df):
        input_counts.append(fact_df.count())
        return original_summarize(fact_df)

    monkeypatch.setattr(requisitions, "summarize_requisitions", summarize_spy)
    requisitions.load_with_summary(warehouse, TRIAL_RUN)
    assert input_counts == [4, 1]
    columns = "req_key", "applications", "day(first_application)", "last_change_batch"
    assert values(warehouse.read(requisitions.SUMMARY), *columns) == [
        ("GAINS", 2, 1, JAN),
        ("LOSES", 1, 2, JAN),
        ("RESTS", 1, 4, None),
    ]
