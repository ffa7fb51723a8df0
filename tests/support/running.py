"""Helpers for running many queries on tiny tables, where query planning dominates the runtime."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from batchwright.catalog import Query
from batchwright.session import BROADCAST_BYTES, WINDOW_ROWS

# Force the large-data plans: never broadcast dimension tables, and split every window partition.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: "0",
    WINDOW_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def running_ahead(
    spark: SparkSession, queries: Iterable[Query], folder: str
) -> Iterator[Callable[[Query], pa.Table]]:
    """Prefetch query results in background threads and yield a function that returns one result."""

    def run_query(query: Query) -> pa.Table:
        return query(spark, folder).toArrow()

    def get_result(query: Query) -> pa.Table:
        return run_query(query) if futures[query].cancel() else futures[query].result()

    pool = ThreadPoolExecutor(3)
    futures = {
        query: pool.submit(run_query, query) for query in reversed(list(queries))
    }
    try:
        yield get_result
    finally:
        pool.shutdown(cancel_futures=True)
