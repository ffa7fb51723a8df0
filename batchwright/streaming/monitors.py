"""Streaming monitors for extract arrivals and overdue loads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import literal
from batchwright.functions.times import hour_start
from batchwright.monitoring.runs import TASK_AND_DATE, with_next_event
from batchwright.operators.conform import conform
from batchwright.operators.grouping import aggregate
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.plans.tables import EXECUTION_LOG, Table
from batchwright.sources.warehouse import Warehouse
from batchwright.streaming.runner import StreamJob

OVERDUE_LOADS = Table(
    "etl_overdue_loads",
    {
        "log_id": "bigint",
        "task_name": "string",
        "src_file_date": "date",
        "started_at": "timestamp_ntz",
        "deadline": "timestamp_ntz",
    },
)
_RECENT_EVENTS = Table(
    "etl_recent_load_events", EXECUTION_LOG.columns, owner=OVERDUE_LOADS.name
)

# How long past a deadline, in event time, to wait for an END or FAILED event.
_GRACE_PERIOD = timedelta(seconds=1)


class ArrivalMonitor(StreamJob):
    """Writes total and invalid row counts per batch and arrival hour after each micro-batch.

    The state is one row per batch and hour. That is small enough to run without a watermark, which
    would drop late rows.
    """

    output_mode = "complete"

    def __init__(self, warehouse: Warehouse, feed: Feed):
        super().__init__(warehouse, f"{feed.extract_name}_arrivals")
        self._feed = feed
        schema = {
            BATCH_DATE: "date",
            "hour_start": "timestamp_ntz",
            "row_count": "bigint",
            "blank_keys": "bigint",
            "bad_rows": "bigint",
            "last_loaded_at": "timestamp_ntz",
        }
        self.table = Table(self.name, schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        conformed_df = conform(stream_df, self._feed)
        return aggregate(
            conformed_df.selectExpr("*", f"{hour_start('loaded_at')} AS hour_start"),
            [BATCH_DATE, "hour_start"],
            row_count="count(*)",
            blank_keys=f"count_if({self._feed.key.target} IS NULL)",
            bad_rows="count(bad_columns)",
            last_loaded_at="max(loaded_at)",
        )

    def apply(self, rows: DataFrame, micro_batch_id: int) -> None:
        self.warehouse.replace(self.table, rows)


class OverdueLoadMonitor(StreamJob):
    """Appends an alert to ``OVERDUE_LOADS`` for each load that has not ended within ``timeout``.

    Log events must arrive in event-time order; the latest event of any type sets the current time.
    LOAD events that are too recent to evaluate are kept in a state table, committed atomically with
    the alerts, the maximum event time and the micro-batch id. A stream-stream join would instead
    pair every start with every end of a busy task, and would track time only to the millisecond.
    """

    def __init__(
        self, warehouse: Warehouse, timeout: timedelta = timedelta(minutes=15)
    ):
        super().__init__(warehouse, OVERDUE_LOADS.name)
        self._patience = timeout

    def apply(self, rows: DataFrame, micro_batch_id: int) -> None:
        marks = self.warehouse.marks
        if micro_batch_id <= marks.get("overdue_trigger", -1):
            return
        max_event_time = rows.selectExpr("max(event_time)").first()[0]
        if max_event_time is None:
            return
        if "overdue_clock" in marks:
            max_event_time = max(
                max_event_time, datetime.fromisoformat(marks["overdue_clock"])
            )

        new_events_df = rows.filter(
            "event_step = 'LOAD' AND event_name IN ('START', 'END', 'FAILED')"
        )
        events_df = self.warehouse.read(_RECENT_EVENTS).unionByName(new_events_df)
        is_expired = (
            f"event_time < {literal(max_event_time - self._patience - _GRACE_PERIOD)}"
        )
        transaction = self.warehouse.transaction()
        transaction.append(OVERDUE_LOADS, self._unanswered(events_df, is_expired))
        transaction.replace(_RECENT_EVENTS, events_df.filter(f"NOT {is_expired}"))
        transaction.commit(
            overdue_trigger=micro_batch_id, overdue_clock=max_event_time.isoformat()
        )

    def _unanswered(self, events_df: DataFrame, is_expired: str) -> DataFrame:
        deadline_expr = (
            f"event_time + INTERVAL {self._patience.total_seconds()} SECONDS"
        )
        return (
            with_next_event(events_df, TASK_AND_DATE, "event_name != 'START'")
            .filter(f"event_name = 'START' AND {is_expired}")
            .filter(f"following IS NULL OR following.event_time > {deadline_expr}")
            .selectExpr("*", "event_time AS started_at", f"{deadline_expr} AS deadline")
        )
