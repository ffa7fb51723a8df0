"""Reconstruct steps, runs and incidents from a log that has no run ID and may be missing events.

The log may be heavily skewed toward one task, so all ordering uses ``with_running_aggregates``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from batchwright.functions.times import micros_between
from batchwright.operators.grouping import aggregate
from batchwright.operators.ordered import (
    last_before,
    with_running_aggregates,
    sum_before,
)

LOG_ORDER = ["event_time", "log_id"]
TASK_AND_DATE = ["task_name", "src_file_date"]

_IS_LOAD_END = "event_step = 'LOAD' AND event_name IN ('END', 'FAILED')"


def with_next_event(
    events: DataFrame, group_keys: Sequence[str], condition: str = "true"
) -> DataFrame:
    """Add ``following``: the group's next event, in log order, that satisfies ``condition``."""
    event_expr = f"IF({condition}, struct(log_id, event_name, event_time, records_affected), NULL)"
    return with_running_aggregates(
        events,
        group_keys,
        LOG_ORDER,
        descending=True,
        following=last_before(event_expr),
    )


def compute_step_durations(log: DataFrame) -> DataFrame:
    """Return each START's outcome and duration; OPEN if followed by another START or no event."""
    events = log.filter("event_name IN ('START', 'END', 'ERROR', 'FAILED')").drop(
        "message"
    )
    start_events = with_next_event(events, [*TASK_AND_DATE, "event_step"]).filter(
        "event_name = 'START'"
    )
    steps = start_events.selectExpr(
        "*", "IF(following.event_name != 'START', following, NULL) AS ending"
    )
    return steps.selectExpr(
        "log_id",
        *TASK_AND_DATE,
        "event_step",
        "event_time AS started_at",
        "coalesce(ending.event_name, 'OPEN') AS outcome",
        f"{micros_between('event_time', 'ending.event_time')} AS duration_us",
        "ending.records_affected",
    )


def summarize_load_runs(log: DataFrame) -> DataFrame:
    """Return one row per run, spanning from a LOAD START to the next for the same task and date."""
    start_flag = "CAST(event_step = 'LOAD' AND event_name = 'START' AS int)"
    running_counts = with_running_aggregates(
        log.drop("message"), TASK_AND_DATE, LOG_ORDER, begun=sum_before(start_flag)
    )
    events = running_counts.selectExpr(
        "*", f"CAST(begun + {start_flag} AS int) AS attempt"
    )
    runs = aggregate(
        events.filter("attempt > 0"),
        [*TASK_AND_DATE, "attempt"],
        first_id=_first_matching_expr("log_id"),
        events="count(*)",
        ending=_first_matching_expr(
            "struct(event_name, records_inserted, records_updated)", _IS_LOAD_END
        ),
        rows_staged=_first_matching_expr(
            "records_affected", "event_step = 'STAGE' AND event_name = 'END'"
        ),
        error_step=_first_matching_expr("event_step", "event_name = 'ERROR'"),
    )
    return runs.selectExpr(
        "first_id AS log_id",
        *TASK_AND_DATE,
        "attempt",
        "events",
        "coalesce(ending.event_name, 'OPEN') AS outcome",
        "ending.records_inserted",
        "ending.records_updated",
        "rows_staged",
        "error_step",
    )


def find_incidents(log: DataFrame) -> DataFrame:
    """Group each task's consecutive failed loads into incidents, with the time to recovery."""
    end_events = with_next_event(
        log.filter(_IS_LOAD_END), ["task_name"], "event_name = 'END'"
    )
    incidents = aggregate(
        end_events.filter("event_name = 'FAILED'"),
        ["task_name", "following"],
        opening=_first_matching_expr("struct(log_id, event_time, message)"),
        failures="count(*)",
    )
    return incidents.selectExpr(
        "opening.log_id",
        "task_name",
        "opening.event_time AS failed_at",
        "opening.message AS first_message",
        "failures",
        "following.event_time AS recovered_at",
        f"{micros_between('opening.event_time', 'following.event_time')} AS outage_us",
    )


def _first_matching_expr(expr: str, condition: str = "true") -> str:
    return f"min_by({expr}, struct({', '.join(LOG_ORDER)})) FILTER (WHERE {condition})"
