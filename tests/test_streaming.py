"""Streaming output is consistent across micro-batch boundaries, restarts and replays."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from batchwright.loads.backlog import load_backlog
from batchwright.lookups.queries import assign_surrogate_keys
from batchwright.plans.expected import expected_sql
from batchwright.plans.tables import EXECUTION_LOG
from batchwright.sources.warehouse import Warehouse
from batchwright.streaming import queries
from batchwright.streaming.current_state import CurrentStateStream
from batchwright.streaming.monitors import (
    OVERDUE_LOADS,
    ArrivalMonitor,
    OverdueLoadMonitor,
)
from batchwright.streaming.runner import read_file_stream
from batchwright.streaming.validation import ValidationStream
from tests.support import made_up
from tests.support.made_up import (
    FEB,
    JAN,
    MAR,
    ORDERS,
    make_log_event,
    make_extract_row,
)
from tests.support.results import assert_same_table, run_in_duckdb


class StreamHarness:
    """Runs a streaming job one input file at a time, restarting from its checkpoint for each."""

    def __init__(self, spark, folder, make_job, table=ORDERS.extract, **given):
        self._root = made_up.create_warehouse(spark, folder, **given).root.path
        self._inbox = folder / "inbox"
        self._inbox.mkdir()
        self._spark = spark
        self._make_job = make_job
        self._table = table

    def deliver(self, rows, twice=False):
        """Process ``rows`` as a new file. With ``twice``, crash after commit to force a replay."""
        file_index = len(list(self._inbox.iterdir()))
        made_up.write_table(self._inbox / f"{file_index}.parquet", self._table, rows)
        input_df = read_file_stream(
            self._spark, self._table, str(self._inbox), files_per_trigger=1
        )
        if twice:
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                self._crashing_job().drain(input_df)
        job = self._make_job(Warehouse(self._spark, self._root))
        job.drain(input_df)
        return job

    def _crashing_job(self):
        job = self._make_job(Warehouse(self._spark, self._root))
        original_apply = job.apply

        def apply_and_crash(rows, batch_id):
            original_apply(rows, batch_id)
            raise RuntimeError("made-up crash")

        job.apply = apply_and_crash
        return job


def values(rows, *columns):
    return sorted(rows.selectExpr(*columns).collect())


def test_validation_routes_each_row_exactly_once(spark, tmp_path):
    valid_row = make_extract_row(1, FEB, order_no="A", note=" x ")
    invalid_row = make_extract_row(2, FEB, total="?")
    stream = StreamHarness(spark, tmp_path, lambda w: ValidationStream(w, ORDERS))
    stream.deliver([valid_row, valid_row], twice=True)
    stream.deliver([invalid_row, valid_row])
    job = stream.deliver(
        [invalid_row, make_extract_row(3, JAN, order_no="A", note="late")]
    )
    assert values(job.warehouse.read(job.accepted), "row_id", "note") == [
        (1, " x "),
        (3, "late"),
    ]
    quarantined = values(
        job.warehouse.read(job.quarantined), "total", "reason", "bad_columns"
    )
    assert quarantined == [("?", "BLANK_KEY", "total")]


def test_late_row_does_not_overwrite_newer_state(spark, tmp_path):
    def read_current_state(job):
        state_df = Warehouse(spark, job.warehouse.root.path).read(job.table)
        return values(state_df, "order_key", "amount", "array_sort(listed_in)")

    stream = StreamHarness(
        spark, tmp_path, lambda w: CurrentStateStream(w, ORDERS, ["amount"])
    )
    job = stream.deliver(
        [make_extract_row(1, FEB, order_no="a", total="2")], twice=True
    )
    assert read_current_state(job) == [("A", 2, [FEB])]
    job = stream.deliver(
        [
            make_extract_row(9, JAN, order_no="A", total="1"),
            make_extract_row(3, MAR, order_no="A", total="bad"),
            make_extract_row(4, MAR, order_no="B"),
        ]
    )
    assert read_current_state(job) == [("A", 2, [JAN, FEB]), ("B", None, [MAR])]
    job = stream.deliver([make_extract_row(5, MAR, order_no="A", total="5")])
    assert read_current_state(job) == [("A", 5, [JAN, FEB, MAR]), ("B", None, [MAR])]


def test_arrival_counts_accumulate_across_batches_and_include_late_rows(
    spark, tmp_path
):
    stream = StreamHarness(spark, tmp_path, lambda w: ArrivalMonitor(w, ORDERS))
    stream.deliver([make_extract_row(1, MAR, order_no="A")], twice=True)
    job = stream.deliver(
        [make_extract_row(2, MAR, total="?"), make_extract_row(3, JAN, order_no="A")]
    )
    columns = "hour_start", "row_count", "blank_keys", "bad_rows"
    assert values(job.warehouse.read(job.table), *columns) == [
        (made_up.arrival(JAN), 1, 0, 0),
        (made_up.arrival(MAR), 2, 1, 1),
    ]


def test_running_stream_commits_after_each_input_file(spark, tmp_path):
    warehouse = made_up.create_warehouse(spark, tmp_path)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = ArrivalMonitor(warehouse, ORDERS)
    query = job.start(
        read_file_stream(spark, ORDERS.extract, str(input_dir)), "100 milliseconds"
    )
    try:
        for row_id in (1, 2):
            made_up.write_table(
                tmp_path / "upload", ORDERS.extract, [make_extract_row(row_id, JAN)]
            )
            (tmp_path / "upload").rename(input_dir / f"{row_id}.parquet")
            # The first call may return based on a directory listing taken before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            committed_df = Warehouse(spark, warehouse.root.path).read(job.table)
            assert values(committed_df, "row_count") == [(row_id,)]
    finally:
        query.stop()


def test_overdue_alert_fires_after_event_time_passes_deadline(spark, tmp_path):
    start = datetime(2024, 1, 1)
    deadline = start + timedelta(minutes=15)
    epsilon = timedelta(microseconds=1)
    stream = StreamHarness(spark, tmp_path, OverdueLoadMonitor, EXECUTION_LOG)

    def process_events(*events, twice=False):
        return values(
            stream.deliver(list(events), twice).warehouse.read(OVERDUE_LOADS), "log_id"
        )

    assert process_events(make_log_event(9, "END", start, task_name="ends first")) == []
    early_alerts = process_events(
        make_log_event(1, "START", start, task_name="ends first"),
        make_log_event(2, "START", start, task_name="on time"),
        make_log_event(3, "START", start, task_name="too late"),
        make_log_event(4, "END", deadline, task_name="on time"),
        make_log_event(5, "END", deadline + epsilon, task_name="too late"),
        make_log_event(6, "START", deadline + timedelta(seconds=1), event_step="STAGE"),
    )
    assert early_alerts == []
    time_advance_event = make_log_event(
        7, "END", deadline + timedelta(seconds=1) + epsilon, event_step="STAGE"
    )
    assert process_events(time_advance_event, twice=True) == [(3,)]


def test_alerts_are_independent_of_batch_boundaries(spark, tmp_path, awkward):
    log = pq.read_table(Path(awkward) / "etl_execution_log.parquet").sort_by(
        "event_time"
    )
    stream = StreamHarness(spark, tmp_path, OverdueLoadMonitor, EXECUTION_LOG)
    for offset in (0, 170, 340):
        job = stream.deliver(log.slice(offset, 170).to_pylist(), twice=offset == 170)
    expected = run_in_duckdb(expected_sql(queries.stream_overdue_loads), awkward)
    assert_same_table(job.warehouse.read(OVERDUE_LOADS).toArrow(), expected)
