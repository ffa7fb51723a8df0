"""Predict staging duration: seconds = task pace (seconds per row) x (rows + overhead).

The overhead is the fixed cost of a run, expressed in rows, and is shared by all tasks. Paces are
estimated as medians in log space, which makes them robust to occasional stalled runs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from batchwright.functions.times import micros_between
from batchwright.monitoring.runs import TASK_AND_DATE, with_next_event
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import Sized, join_dimension, store_sized

_OVERHEADS = tuple(2**power for power in range(25))

# Defaults when there is no training data: 0.5 seconds, plus 0.5 seconds per 2,000 rows.
_FALLBACK_OVERHEAD = 2000
_FALLBACK_LOG_PACE = -8.3

# Prior weight of the global pace, in observations per task. Stabilizes rarely run tasks' estimates.
_PRIOR_TIMINGS = 0.3


def staging_timings(log: DataFrame) -> DataFrame:
    """Return the duration of each STAGE START whose next event is a later END with a row count."""
    events = with_next_event(
        log.filter("event_step = 'STAGE'").drop("message"), TASK_AND_DATE
    )
    return (
        events.filter("event_name = 'START' AND following.event_name = 'END'")
        .filter("following.event_time > event_time AND following.records_affected >= 0")
        .selectExpr(
            "log_id",
            "task_name",
            "following.event_time AS ended_at",
            "following.records_affected AS staged_rows",
            f"{micros_between('event_time', 'following.event_time')} / 1e6 AS actual_seconds",
        )
    )


@dataclass(frozen=True)
class StagingModel:
    """A fitted duration model. ``log_pace`` is the fallback for tasks not in ``task_paces``."""

    overhead: int
    log_pace: float
    task_paces: Sized

    @classmethod
    def fit(cls, timings: DataFrame) -> "StagingModel":
        """Grid search for the overhead that minimizes pace spread, then fit each task's pace."""
        grid_df = timings.selectExpr("*", f"explode(array{_OVERHEADS}) AS overhead")
        quantiles_expr = f"percentile_approx({_log_seconds_per_row('overhead')}, array(0.1, 0.5, 0.9), 1000)"
        candidates = aggregate(
            grid_df, ["overhead"], quantiles=quantiles_expr
        ).collect()
        _, overhead, log_pace = min(
            (
                (p90 - p10, overhead, median)
                for overhead, (p10, median, p90) in candidates
            ),
            default=(0, _FALLBACK_OVERHEAD, _FALLBACK_LOG_PACE),
        )
        weighted_pace_expr = f"count(*) * percentile_approx({_log_seconds_per_row(str(overhead))}, 0.5, 1000)"
        smoothed_pace_expr = f"({weighted_pace_expr} + {_PRIOR_TIMINGS * log_pace}D) / (count(*) + {_PRIOR_TIMINGS}D)"
        task_paces = aggregate(timings, ["task_name"], log_pace=smoothed_pace_expr)
        return cls(overhead, log_pace, store_sized(task_paces))

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to rows with a ``task_name`` and ``staged_rows``."""
        seconds_expr = f"exp(coalesce(log_pace, {self.log_pace}D)) * (staged_rows + {self.overhead}D)"
        joined_df = join_dimension(runs, self.task_paces, ["task_name"])
        return joined_df.selectExpr(
            *runs.columns, f"{seconds_expr} AS predicted_seconds"
        )


def _log_seconds_per_row(overhead: str) -> str:
    return f"ln(actual_seconds / (CAST(staged_rows AS double) + {overhead}))"
