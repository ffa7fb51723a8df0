"""Fault injection for loads: simulate a crash or failure, then report visible state and recovery."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import partial, reduce
from typing import Any

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from batchwright.functions.sql_text import literal
from batchwright.loads.backlog import load_next_batch
from batchwright.loads.batches import Batch, BatchRejected
from batchwright.loads.execution_log import task_name
from batchwright.loads.job import LoadJob
from batchwright.lookups.members import Members
from batchwright.monitoring.batches import find_unmatched_loads
from batchwright.operators.control import (
    batch_states,
    filter_fact_control,
    filter_feed_control,
)
from batchwright.operators.grouping import aggregate
from batchwright.plans.feed import Feed
from batchwright.plans.run import Run
from batchwright.plans.tables import CONTROL, EXECUTION_LOG
from batchwright.sources.inline import create_literal_df
from batchwright.sources.landing import get_staged_totals
from batchwright.sources.tables import Tables, get_partition_value
from batchwright.sources.warehouse import Transaction, Warehouse

_UNION = partial(DataFrame.unionByName, allowMissingColumns=True)


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` to bypass the load's error handlers."""


class CrashingWarehouse(Warehouse):
    """A warehouse that crashes immediately before or after committing a feed's fact table."""

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed, after_commit: bool = False
    ):
        super().__init__(spark, root)
        self._feed = feed
        self._after_commit = after_commit

    def publish(
        self, owner: str, changed: Mapping[str, Sequence[str]], marks: Mapping[str, Any]
    ) -> None:
        control = self._feed.control
        new_folders = set(changed.get(control.name, ())) - set(self.folders_of(control))
        should_crash = self._feed.fact.control_name in {
            get_partition_value(control, folder) for folder in new_folders
        }
        if self._after_commit or not should_crash:
            super().publish(owner, changed, marks)
        if should_crash:
            raise SimulatedCrash


class FailingLookupJob(LoadJob):
    """A load job that injects a Spark failure when writing one lookup's new members."""

    FAULT = "the drill broke this lookup"

    def __init__(self, warehouse: Warehouse, feed: Feed, run: Run, lookup: str):
        super().__init__(warehouse, feed, run)
        self._table = feed.category(lookup).table

    def transaction_for(
        self, batches: Sequence[Batch], control_folders: Sequence[str]
    ) -> Transaction:
        transaction = super().transaction_for(batches, control_folders)
        table = self._table
        if batches[0].target_tbl_name != table.control_name:
            return transaction
        error_expr = f"raise_error({literal(self.FAULT)})"
        columns = (
            f"CAST({error_expr} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
        single_row_df = self.warehouse.spark.range(0, 1, numPartitions=1)
        return transaction.append(table, single_row_df.selectExpr(*columns))


def simulate_crash_and_restart(
    spark: SparkSession, root: str, feed: Feed, run: Run, amount_col: str
) -> DataFrame:
    """Crash the next batch load and retry it, reporting committed state before, between and after.

    ``amount_col`` is a fact column whose sum serves as a checksum.
    """

    def snapshot(phase: str) -> DataFrame:
        metrics_df = _snapshot_metrics(Warehouse(spark, root), feed, run, amount_col)
        return metrics_df.selectExpr(f"{literal(phase)} AS phase", "*")

    before_df = snapshot("BEFORE")
    with suppress(SimulatedCrash, BatchRejected):
        load_next_batch(LoadJob(CrashingWarehouse(spark, root, feed), feed, run))
    stopped_df = snapshot("STOPPED")
    with suppress(BatchRejected):
        load_next_batch(LoadJob(Warehouse(spark, root), feed, run))
    return before_df.union(stopped_df).union(snapshot("RESTARTED"))


def simulate_crash_before_logging(
    spark: SparkSession, root: str, feed: Feed, run: Run
) -> DataFrame:
    """Crash the next load between its commit and its final log events, then restart twice.

    For each phase, reports the fact table's ``control_rows``, its logged load completions
    (``loads_ended``) and their ``affected`` row count, and the ``mismatches`` between the control
    table and the execution log.
    """
    task_filter = f"task_name = {literal(task_name(feed.fact.control_name))}"

    def snapshot(phase: str) -> dict[str, Any]:
        control_df, log_df = map(Warehouse(spark, root).read, (CONTROL, EXECUTION_LOG))
        end_events_df = log_df.filter(
            f"{task_filter} AND event_step = 'LOAD' AND event_name = 'END'"
        )
        metric_inputs = [
            filter_fact_control(control_df, feed).selectExpr("1 AS recorded"),
            end_events_df.selectExpr("1 AS ended", "records_affected"),
            find_unmatched_loads(control_df, log_df)
            .filter(task_filter)
            .select("problem"),
        ]
        metrics_df = reduce(_UNION, metric_inputs).selectExpr(
            "count(recorded) AS control_rows",
            "count(ended) AS loads_ended",
            "coalesce(sum(records_affected), 0) AS affected",
            "count(problem) AS mismatches",
        )
        return {"phase": phase, **metrics_df.first().asDict()}

    snapshots = [snapshot("BEFORE")]
    with suppress(SimulatedCrash, BatchRejected):
        load_next_batch(
            LoadJob(CrashingWarehouse(spark, root, feed, after_commit=True), feed, run)
        )
    snapshots.append(snapshot("STOPPED"))
    for phase in ("RESTARTED", "RESTARTED_AGAIN"):
        LoadJob(Warehouse(spark, root), feed, run).find_batches()
        snapshots.append(snapshot(phase))
    counts_schema = ", ".join(f"{name} bigint" for name in list(snapshots[0])[1:])
    return create_literal_df(spark, snapshots, f"phase string, {counts_schema}")


def simulate_lookup_failure(
    spark: SparkSession, root: str, feed: Feed, run: Run, lookup: str
) -> DataFrame:
    """Load the next batch with a fault injected into one lookup; retry without it if it triggers.

    Reports the logged outcome and the number of rows added for each ``attempt`` and target.
    """
    failing_job = FailingLookupJob(Warehouse(spark, root), feed, run, lookup)
    baseline = Warehouse(spark, root)
    try:
        with suppress(BatchRejected):
            load_next_batch(failing_job)
    except SparkRuntimeException as error:
        if FailingLookupJob.FAULT not in str(error):
            raise
    else:
        return _snapshot_targets(1, failing_job, baseline)
    failed_df = _snapshot_targets(1, failing_job, baseline)
    retry_job = LoadJob(Warehouse(spark, root), feed, run)
    with suppress(BatchRejected):
        load_next_batch(retry_job)
    return failed_df.union(_snapshot_targets(2, retry_job, failing_job.warehouse))


def _snapshot_targets(attempt: int, job: LoadJob, baseline: Tables) -> DataFrame:
    """Return one row per target with its committed state, or no rows if the run logged nothing."""
    feed = job.feed
    call_prefix = f"CALL {task_name('')}"
    events_df = job.log.read_back().filter("event_name != 'START'")

    def get_row_deltas(tables: Tables, sign: int) -> DataFrame:
        members_df = Members.read(tables, feed.categories).rows.selectExpr(
            "upper(lookup) AS target"
        )
        fact_df = tables.read(feed.fact).selectExpr(literal(feed.fact.control_name))
        return members_df.union(fact_df).selectExpr("target", f"{sign}L AS gain")

    metric_inputs = [
        create_literal_df(
            baseline.spark, ({"target": name} for name in feed.targets), "target string"
        ),
        events_df.selectExpr(
            f"substring(task_name, {len(task_name('')) + 1}) AS target",
            "IF(event_step = 'LOAD', event_name, NULL) AS last_event",
            "IF(event_name = 'ERROR', event_step, NULL) AS error_step",
        ),
        events_df.filter(f"startswith(event_step, {literal(call_prefix)})").selectExpr(
            f"substring(event_step, {len(call_prefix) + 1}) AS target",
            "event_name AS call_event",
        ),
        get_row_deltas(baseline, -1),
        get_row_deltas(Warehouse(baseline.spark, job.warehouse.root.path), 1),
    ]
    summary_df = aggregate(
        reduce(_UNION, metric_inputs),
        ["target"],
        **{
            column: f"max({column})"
            for column in ("last_event", "call_event", "error_step")
        },
        rows_added="coalesce(sum(gain), 0)",
    ).selectExpr(f"{attempt} AS attempt", "*")
    return summary_df.limit(0) if events_df.isEmpty() else summary_df


def _snapshot_metrics(
    warehouse: Warehouse, feed: Feed, run: Run, amount_col: str
) -> DataFrame:
    control_df = warehouse.read(CONTROL)
    is_pending = (
        f"target_tbl_name = {literal(feed.fact.control_name)} AND reason IS NOT NULL"
    )
    metric_inputs = [
        warehouse.read(feed.fact).selectExpr(
            "1 AS fact_row",
            f"etl_update_datetm = {literal(run.time)} AS is_stamped",
            amount_col,
        ),
        Members.read(warehouse, feed.categories).rows.selectExpr("1 AS member"),
        filter_feed_control(control_df, feed).selectExpr("src_tbl_rec_cnt"),
        batch_states(get_staged_totals(warehouse, feed), control_df, feed).selectExpr(
            f"{is_pending} AS is_pending"
        ),
    ]
    return reduce(_UNION, metric_inputs).selectExpr(
        "count(fact_row) AS fact_rows",
        "count_if(is_stamped) AS stamped_rows",
        f"CAST(coalesce(sum({amount_col}), 0) AS decimal(38,4)) AS amount_total",
        "count(member) AS lookup_members",
        "coalesce(sum(src_tbl_rec_cnt), 0) AS control_total",
        "count_if(is_pending) AS pending",
    )
