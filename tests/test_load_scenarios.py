"""Scenario tests for load guarantees, using the four-column order feed."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest

from batchwright.loads import backlog
from batchwright.loads.batches import BatchRejected
from batchwright.loads.drill import SimulatedCrash, CrashingWarehouse
from batchwright.loads.job import LoadJob
from batchwright.loads.lookup_load import load_lookups
from batchwright.loads.release import release_rows
from batchwright.lookups.members import read_fact_with_names
from batchwright.monitoring.batches import find_unmatched_loads
from batchwright.monitoring.runs import summarize_load_runs
from batchwright.operators.control import flag_for_reload
from batchwright.operators.source_systems import (
    UnknownSourceSystem,
    build_registry,
    resolve_home_source,
)
from batchwright.plans.feed import Category
from batchwright.plans.run import TRIAL_RUN
from batchwright.plans.tables import AUDIT_COLUMNS, CONTROL, EXECUTION_LOG
from batchwright.session import run_concurrently
from batchwright.sources.warehouse import Warehouse
from tests.support import made_up
from tests.support.made_up import (
    FEB,
    JAN,
    MAR,
    ORDERS,
    make_extract_row,
    create_warehouse,
    make_stored_order,
)
from tests.support.results import collect_dicts
from tests.support.row_model import AUDIT_VALUES

STATUSES = ORDERS.category("statuses").table

# A second feed on the same extract.
NOTES_FEED = replace(
    ORDERS, fact_name="noted", attributes=(Category("note", "note_id", lookup="notes"),)
)


def create_job(warehouse):
    """Create a job on a fresh Warehouse instance, so it sees only persisted state."""
    return LoadJob(Warehouse(warehouse.spark, warehouse.root.path), ORDERS, TRIAL_RUN)


def stored(warehouse, table, *columns):
    warehouse.refresh()
    return sorted(warehouse.read(table).selectExpr(*columns).collect())


def get_end_events(warehouse):
    """Return (step, event name) for the fact load's non-START events, in log order."""
    events = stored(
        warehouse, EXECUTION_LOG, "log_id", "task_name", "event_step", "event_name"
    )
    return [
        e[2:]
        for e in events
        if e.task_name == "LOAD_ORDERS" and e.event_name != "START"
    ]


def test_merge_writes_only_new_and_changed_rows(spark, tmp_path):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        orders=[
            make_stored_order("case", note="Hello"),
            make_stored_order("zero"),
            make_stored_order("Both", amount=Decimal(5)),
            make_stored_order("absent", amount=Decimal(1)),
            make_stored_order("new", sys_id=9, amount=Decimal(1)),
        ],
        order_extract=[
            make_extract_row(1, JAN, order_no="CASE", note=" HELLO "),
            make_extract_row(2, JAN, order_no="zero", gift="No", total="0"),
            make_extract_row(3, JAN, order_no="BOTH", gift="No"),
            make_extract_row(4, JAN, order_no=" new ", total="2"),
        ],
    )
    result = backlog.load_next_batch(create_job(warehouse))
    assert (result.inserted, result.updated) == (1, 1)

    old_audit = made_up.OLD_AUDIT_VALUES.values()
    new_audit = AUDIT_VALUES.values()
    columns = (
        "order_id",
        "sys_id",
        "amount",
        "is_gift",
        "note",
        "first_batch",
        "last_change_batch",
    )
    assert stored(warehouse, ORDERS.fact, *columns, *AUDIT_COLUMNS) == [
        ("Both", 4, None, 0, None, None, JAN, *new_audit),
        ("absent", 4, 1, None, None, None, None, *old_audit),
        ("case", 4, None, None, "Hello", None, None, *old_audit),
        ("new", 4, 2, None, None, JAN, JAN, *new_audit),
        ("new", 9, 1, None, None, None, None, *old_audit),
        ("zero", 4, None, None, None, None, None, *old_audit),
    ]

    job = create_job(warehouse)
    assert backlog.load_next_batch(job) is None
    assert backlog.load_backlog(job) == load_lookups(job) == []
    assert create_job(warehouse).warehouse.version == warehouse.version


def test_reprocess_increments_record_count_without_rewriting_unchanged_fact(
    spark, tmp_path
):
    control_rows = [
        made_up.make_control_row(target, "ORDER_EXTRACT", JAN)
        for target in ORDERS.targets
    ]
    warehouse = create_warehouse(
        spark,
        tmp_path,
        orders=[make_stored_order("A")],
        order_extract=[make_extract_row(1, JAN, order_no="A")],
        etl_control=control_rows,
    )
    fact_folders = warehouse.folders_of(ORDERS.fact)
    with pytest.raises(LookupError, match="2024-02-01"):
        backlog.reprocess(create_job(warehouse), FEB)
    backlog.reprocess(create_job(warehouse), JAN)
    columns = (
        "target_tbl_name",
        "src_tbl_rec_cnt",
        "reprocess_flag",
        "etl_update_emp_login_name",
    )
    assert stored(warehouse, CONTROL, *columns) == [
        ("ORDERS", 2, 0, TRIAL_RUN.login),
        ("STATUSES", 1, 0, None),
    ]
    assert warehouse.folders_of(ORDERS.fact) == fact_folders
    assert not warehouse.root.has("data/orders")


@pytest.mark.parametrize(
    ("fault", "step"),
    [
        ({"order_no": "B", "total": "1e3"}, "STAGE"),
        ({"order_no": " "}, "MERGE"),
        ({}, "MERGE"),
    ],
    ids=["bad value", "blank key", "repeated key"],
)
def test_rejected_batch_changes_only_lookups_and_log(spark, tmp_path, fault, step):
    rows = [
        make_extract_row(1, JAN, order_no="A", status="Paid"),
        make_extract_row(2, JAN, order_no="a"),
    ]
    warehouse = create_warehouse(
        spark, tmp_path, order_extract=[rows[0], rows[1] | fault]
    )
    with pytest.raises(BatchRejected):
        backlog.load_next_batch(create_job(warehouse))
    assert stored(warehouse, ORDERS.fact, "order_id") == []
    assert stored(warehouse, STATUSES, "*") == [(1, "Paid", *AUDIT_VALUES.values())]
    assert stored(warehouse, CONTROL, "target_tbl_name") == [("STATUSES",)]
    assert get_end_events(warehouse)[-2:] == [(step, "ERROR"), ("LOAD", "FAILED")]


@pytest.mark.parametrize("subsystems", [[], [1, 2]], ids=["none", "several"])
def test_load_fails_unless_exactly_one_source_system_matches(
    spark, tmp_path, subsystems
):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        order_extract=[make_extract_row(1, JAN, order_no="A")],
        src_sys_registry=[
            made_up.system(4, sub_sys_id, "shop", "WEB") for sub_sys_id in subsystems
        ],
    )
    with pytest.raises(UnknownSourceSystem):
        backlog.catch_up(create_job(warehouse))
    assert get_end_events(warehouse) == [("LOAD", "FAILED")]
    assert stored(warehouse, CONTROL, "*") == []


def test_unreadable_staging_is_logged_as_a_failure_without_a_date(spark, tmp_path):
    warehouse = create_warehouse(spark, tmp_path)
    (tmp_path / "given" / "order_extract.parquet").write_text(
        "made up: this is not Parquet"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        backlog.load_next_batch(create_job(warehouse))
    columns = "task_name", "event_name", "src_file_date", "length(message)"
    assert stored(warehouse, EXECUTION_LOG, *columns) == [
        ("LOAD_ORDERS", "FAILED", None, 255)
    ]


def test_home_source_resolves_from_valid_pairs_in_normalized_registry(spark):
    registry = build_registry(
        spark.sql(
            "SELECT * FROM VALUES (1, 2), (1, 3), (9, 2) AS t (src_sys_id, sub_src_sys_id)"
        ),
        spark.sql(
            "SELECT * FROM VALUES (1, 'Shop'), (5, 'Shop') AS t (src_sys_id, src_sys_name)"
        ),
        spark.sql(
            "SELECT * FROM VALUES (2, 'web ') AS t (sub_src_sys_id, sub_src_sys_name)"
        ),
    )
    assert resolve_home_source(registry, ORDERS).ids == {"sys_id": 1, "sub_sys_id": 2}


def test_crashed_load_is_reported_as_open_and_completes_on_retry(spark, tmp_path):
    warehouse = create_warehouse(
        spark, tmp_path, order_extract=[make_extract_row(1, JAN, order_no="A")]
    )
    crashing_warehouse = CrashingWarehouse(spark, warehouse.root.path, ORDERS)
    with pytest.raises(SimulatedCrash):
        backlog.load_next_batch(LoadJob(crashing_warehouse, ORDERS, TRIAL_RUN))
    assert any("/orders/" in folder for folder in warehouse.unused_folders())
    assert stored(warehouse, ORDERS.fact, "order_id") == []

    backlog.load_next_batch(create_job(warehouse))
    assert stored(warehouse, CONTROL, "src_tbl_rec_cnt") == [(1,), (1,)]
    runs_df = summarize_load_runs(warehouse.read(EXECUTION_LOG)).filter(
        "task_name = 'LOAD_ORDERS'"
    )
    assert sorted(runs_df.select("attempt", "outcome").collect()) == [
        (1, "OPEN"),
        (2, "END"),
    ]
    assert find_unmatched_loads(
        warehouse.read(CONTROL), warehouse.read(EXECUTION_LOG)
    ).isEmpty()


def test_events_are_logged_exactly_once_after_post_commit_crash(spark, tmp_path):
    warehouse = create_warehouse(
        spark, tmp_path, order_extract=[make_extract_row(1, JAN, order_no="A")]
    )
    crashing_warehouse = CrashingWarehouse(
        spark, warehouse.root.path, ORDERS, after_commit=True
    )
    with pytest.raises(SimulatedCrash):
        backlog.load_next_batch(LoadJob(crashing_warehouse, ORDERS, TRIAL_RUN))
    assert get_end_events(warehouse)[-1] == ("STAGE", "END")

    for _ in range(2):
        assert backlog.load_next_batch(create_job(warehouse)) is None
    steps = ["CALL LOAD_STATUSES", "STAGE", "MERGE", "CONTROL", "LOAD"]
    assert get_end_events(warehouse) == [(step, "END") for step in steps]
    assert stored(warehouse, EXECUTION_LOG, "log_id", "records_inserted")[-1][1] == 1
    assert find_unmatched_loads(
        warehouse.read(CONTROL), warehouse.read(EXECUTION_LOG)
    ).isEmpty()


def test_tolerant_load_accounts_for_every_row(spark, tmp_path):
    late_arrival = {"loaded_at": made_up.arrival(JAN) + timedelta(days=1)}
    rows = [
        make_extract_row(1, JAN, order_no="A", total="1", **late_arrival),
        make_extract_row(2, JAN, order_no="a", total="2"),
        make_extract_row(3, JAN, order_no="A", total="three", **late_arrival),
        make_extract_row(4, JAN, order_no="", total="four"),
    ]
    warehouse = create_warehouse(spark, tmp_path, order_extract=rows * 2)
    backlog.load_backlog(create_job(warehouse))
    assert stored(warehouse, ORDERS.fact, "order_id", "amount") == [("A", 1)]
    assert stored(
        warehouse, ORDERS.quarantine, "row_id", "total", "reason", "bad_columns"
    ) == [
        (2, "2", "SUPERSEDED", None),
        (3, "three", "BAD_VALUE", "total"),
        (4, "four", "BLANK_KEY", "total"),
    ]
    assert stored(warehouse, CONTROL, "src_tbl_rec_cnt") == [(8,), (8,)]


@pytest.mark.parametrize("batches_per_commit", [2, 3])
def test_backlog_counts_per_batch_and_ignores_lookup_members_from_later_batches(
    spark, tmp_path, as_if_large, batches_per_commit
):
    warehouse = create_warehouse(
        spark,
        tmp_path,
        orders=[make_stored_order("restored", amount=Decimal(1))],
        order_extract=[
            make_extract_row(1, JAN, order_no="early", status="Paid"),
            make_extract_row(2, JAN, order_no="restored", total="2"),
            make_extract_row(3, FEB, order_no="Later", status="Paid"),
            make_extract_row(4, FEB, order_no="restored", total="2.0"),
            make_extract_row(5, MAR, order_no="LATER", status="Paid", total="3"),
            make_extract_row(6, MAR, order_no="restored", total="1"),
        ],
        etl_control=[made_up.make_control_row("STATUSES", "ORDER_EXTRACT", JAN)],
    )
    job = create_job(warehouse)
    results = backlog.load_backlog(job, batches_per_commit)
    counts = [
        (result.src_file_date, result.inserted, result.updated) for result in results
    ]
    assert counts == [(JAN, 1, 1), (FEB, 1, 0), (MAR, 0, 2)]
    columns = (
        "order_id",
        "status_name",
        "amount",
        "etl_update_emp_login_name",
        "last_change_batch",
    )
    assert sorted(
        read_fact_with_names(job.warehouse, ORDERS).select(*columns).collect()
    ) == [
        ("Later", "PAID", 3, TRIAL_RUN.login, MAR),
        ("early", None, None, TRIAL_RUN.login, JAN),
        ("restored", None, 1, TRIAL_RUN.login, MAR),
    ]


def test_merge_skips_other_systems_files_and_unchanged_key_variants(spark, tmp_path):
    key_variants = [
        make_stored_order("a", note="old"),
        make_stored_order("A ", note="new"),
    ]
    orders = [*key_variants, make_stored_order("a", sys_id=9)]
    rows = [
        make_extract_row(1, JAN, order_no="B"),
        make_extract_row(2, FEB, order_no="A", note="new"),
    ]
    warehouse = create_warehouse(spark, tmp_path, orders=orders, order_extract=rows)
    job = LoadJob(warehouse, ORDERS, TRIAL_RUN)
    backlog.load_next_batch(job)
    first_load_folders = set(warehouse.folders_of(ORDERS.fact))
    assert backlog.load_next_batch(job).updated == 1

    unchanged_folders = list(
        first_load_folders & set(warehouse.folders_of(ORDERS.fact))
    )
    unchanged_df = warehouse.scan(ORDERS.fact, unchanged_folders).select(
        "order_id", "sys_id"
    )
    assert sorted(unchanged_df.collect()) == [("B", 4), ("a", 9)]
    assert stored(
        warehouse, ORDERS.fact, "order_id", "sys_id", "note", "last_change_batch"
    ) == [
        ("A ", 4, "new", None),
        ("B", 4, None, JAN),
        ("a", 4, "new", FEB),
        ("a", 9, None, None),
    ]


def test_reload_does_not_duplicate_quarantined_rows(spark, tmp_path):
    rows = [make_extract_row(1, JAN, order_no="A", total="?"), make_extract_row(2, FEB)]
    warehouse = create_warehouse(spark, tmp_path, order_extract=rows)
    job = LoadJob(warehouse, ORDERS, TRIAL_RUN)
    backlog.load_backlog(job)
    warehouse.replace(ORDERS.control, flag_for_reload(job.control_rows(), ORDERS, JAN))
    assert len(backlog.load_backlog(job)) == 1
    assert stored(warehouse, ORDERS.quarantine, "row_id") == [(1,), (2,)]


def test_release_merges_corrected_rows_once_without_overwriting_newer_rows(
    spark, tmp_path
):
    invalid_total = {"total": "?"}
    rows = [
        make_extract_row(1, JAN, order_no="new", **invalid_total),
        make_extract_row(2, JAN, order_no="same", **invalid_total),
        make_extract_row(3, JAN, order_no="relisted", **invalid_total),
        make_extract_row(4, JAN, order_no="twice", **invalid_total),
        make_extract_row(5, FEB, **invalid_total),
        make_extract_row(6, FEB, order_no="relisted", total="6"),
    ]
    orders = [make_stored_order("same", amount=Decimal(2)), make_stored_order("twice")]
    warehouse = create_warehouse(spark, tmp_path, orders=orders, order_extract=rows)
    backlog.load_backlog(LoadJob(warehouse, ORDERS, TRIAL_RUN))

    def release(*corrections):
        corrections_df = spark.createDataFrame(
            corrections, ["row_id", "column_name", "new_text"]
        )
        release_rows(warehouse, ORDERS, corrections_df, TRIAL_RUN)
        return stored(
            warehouse, ORDERS.quarantine, "row_id", "total", "corrections", "outcome"
        )

    corrections = [
        *((row_id, "total", str(row_id)) for row_id in (1, 2, 3, 5)),
        (5, "order_no", "TWICE"),
    ]
    assert (outcomes := release(*corrections)) == [
        (1, "?", 1, "INSERTED"),
        (2, "?", 1, "UNCHANGED"),
        (3, "?", 1, "SUPERSEDED"),
        (4, "?", 0, "HELD"),
        (5, "?", 2, "UPDATED"),
    ]
    version = warehouse.version
    assert (release(*corrections), warehouse.version) == (outcomes, version)
    with pytest.raises(Exception, match="no column sum"):
        release((4, "sum", "4"))
    assert release((4, "total", "4"))[3] == (4, "?", 1, "SUPERSEDED")
    amounts = stored(warehouse, ORDERS.fact, "order_id", "amount")
    assert amounts == [("new", 1), ("relisted", 6), ("same", 2), ("twice", 5)]


def test_concurrent_feeds_both_commit_with_unique_log_ids(spark, tmp_path):
    old_event = made_up.make_log_event(
        1, "START", made_up.arrival(JAN), task_name="LOAD_OTHER"
    )
    warehouse = create_warehouse(
        spark,
        tmp_path,
        order_extract=[
            make_extract_row(1, JAN, order_no="A", status="Paid", note="Hello")
        ],
        etl_control=[made_up.make_control_row("OTHER", "FEED", JAN, src_tbl_rec_cnt=7)],
        etl_execution_log=[old_event],
    )
    jobs = [
        LoadJob(Warehouse(spark, warehouse.root.path), f, TRIAL_RUN)
        for f in (ORDERS, NOTES_FEED)
    ]
    run_concurrently(spark, *(partial(backlog.load_next_batch, job) for job in jobs))
    counts = dict(stored(warehouse, CONTROL, "target_tbl_name", "src_tbl_rec_cnt"))
    assert counts == {"OTHER": 7} | dict.fromkeys(
        [*ORDERS.targets, *NOTES_FEED.targets], 1
    )
    log_ids = stored(warehouse, EXECUTION_LOG, "log_id")
    assert len(set(log_ids)) == len(log_ids) == 1 + 2 * 18


def test_failed_lookup_is_logged_by_name_and_earlier_lookup_stays_committed(
    spark, tmp_path
):
    feed = replace(
        ORDERS, attributes=(ORDERS.field_from("status"), *NOTES_FEED.attributes)
    )
    rows = [make_extract_row(1, JAN, order_no="A", status="Paid", note="Hello")]
    warehouse = create_warehouse(spark, tmp_path, feed, order_extract=rows)
    (tmp_path / "given" / "notes.parquet").write_text("made up: this is not Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        backlog.load_next_batch(LoadJob(warehouse, feed, TRIAL_RUN))
    assert get_end_events(warehouse) == [
        ("CALL LOAD_STATUSES", "END"),
        ("CALL LOAD_NOTES", "ERROR"),
        ("LOAD", "FAILED"),
    ]
    failures_df = warehouse.read(EXECUTION_LOG).filter(
        "event_name IN ('ERROR', 'FAILED')"
    )
    assert ["LOAD_NOTES" in event.message for event in failures_df.collect()] == [
        True
    ] * 4
    assert stored(warehouse, CONTROL, "target_tbl_name") == [("STATUSES",)]


def test_lookup_ids_are_stable_across_loads(spark, tmp_path):
    names = [(JAN, "ACCEPTED"), (JAN, "new"), (JAN, "New"), (JAN, " "), (FEB, "Agency")]
    warehouse = create_warehouse(
        spark,
        tmp_path,
        statuses=made_up.members("statuses", {7: "Accepted"}),
        order_extract=[
            make_extract_row(i, day, status=name) for i, (day, name) in enumerate(names)
        ],
    )
    for day in (JAN, FEB):
        (result,) = load_lookups(create_job(warehouse), max_batches=1)
        assert (result.src_file_date, result.names_inserted) == (day, 1)
    members = stored(warehouse, STATUSES, "statuses_id", "statuses_name")
    assert members == [(7, "Accepted"), (8, "New"), (9, "Agency")]


def test_interleaved_runs_get_unique_log_ids(spark, tmp_path):
    rows = [make_extract_row(day.month, day) for day in (JAN, FEB, MAR)]
    warehouse = create_warehouse(spark, tmp_path, order_extract=rows)
    first_job, second_job = (LoadJob(warehouse, ORDERS, TRIAL_RUN) for _ in range(2))
    for job in (first_job, second_job, first_job):
        load_lookups(job, max_batches=1)
    log_ids = [event.log_id for event in stored(warehouse, EXECUTION_LOG, "log_id")]
    assert log_ids == list(range(log_ids[0], log_ids[0] + 24))
    assert {
        event["src_file_date"] for event in collect_dicts(first_job.log.read_back())
    } == {JAN, MAR}


def test_feed_loads_without_lookups_or_strict_rules(spark, tmp_path):
    feed = replace(ORDERS, attributes=(ORDERS.field_from("note"),))
    rows = [
        make_extract_row(1, JAN, order_no="A", note="first"),
        make_extract_row(2, FEB, order_no="A"),
    ]
    warehouse = create_warehouse(spark, tmp_path, feed, order_extract=rows)
    backlog.load_backlog(LoadJob(warehouse, feed, TRIAL_RUN))
    assert read_fact_with_names(warehouse, feed).select(
        "order_id", "note"
    ).collect() == [("A", None)]


@pytest.mark.parametrize(
    "change",
    [
        {"key": ORDERS.field_from("total")},
        {"attributes": ORDERS.attributes * 2},
        {"match_key": ""},
    ],
)
def test_invalid_feed_raises_on_construction(change):
    with pytest.raises(ValueError):
        replace(ORDERS, **change)
