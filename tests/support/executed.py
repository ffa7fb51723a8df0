"""Capture the physical plans of the Spark actions run in a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated with each action's physical plan text when the block exits."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    start_id = get_latest_execution_id()
    yield plans
    new_executions = map(
        status_store.execution, range(start_id + 1, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in new_executions
        if execution.isDefined()
    ]
