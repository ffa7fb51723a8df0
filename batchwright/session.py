"""SparkSession construction and the session settings used by this library."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.batchwright.broadcastBytes"
WINDOW_ROWS = "spark.batchwright.windowRows"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # A load compiles more classes than the default cache size of 100; later batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_THREADS = 16

_CODEGEN_MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"
_MAX_CODEGEN_FIELDS = 24

_codegen_override_lock = threading.Lock()
_codegen_override_counts: Counter[SparkSession] = Counter()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = RECOMMENDED_SETTINGS | dict(settings or {})
    return SparkSession.builder.appName("batchwright").config(map=conf).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured, uncompressed size in bytes for broadcasting a dimension."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def window_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort."""
    return int(spark.conf.get(WINDOW_ROWS, "50000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def wide_steps_unfused(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage code generation for operators with wide schemas.

    Fusing these operators generates long methods that run several times slower until JIT-compiled,
    and every batch generates new ones. An explicitly configured field limit is left unchanged.
    Contexts may nest or overlap across threads; the last one to exit restores the setting.
    """
    with _codegen_override_lock:
        should_override = (
            spark in _codegen_override_counts
            or spark.conf.get(_CODEGEN_MAX_FIELDS_KEY, None) is None
        )
        if should_override:
            spark.conf.set(_CODEGEN_MAX_FIELDS_KEY, _MAX_CODEGEN_FIELDS)
            _codegen_override_counts[spark] += 1
    try:
        yield
    finally:
        with _codegen_override_lock:
            if should_override:
                _codegen_override_counts[spark] -= 1
                if not _codegen_override_counts[spark]:
                    del _codegen_override_counts[spark]
                    spark.conf.unset(_CODEGEN_MAX_FIELDS_KEY)


class SparkThreadPool(ThreadPoolExecutor):
    """A thread pool that inherits the submitting thread's job group, scheduler pool and tags."""

    def __init__(self, spark: SparkSession):
        super().__init__(_MAX_THREADS)
        self._spark = spark

    def submit(self, action: Callable[..., Any], /, *args: Any) -> Future:
        return super().submit(inheritable_thread_target(self._spark)(action), *args)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with SparkThreadPool(spark) as pool:
        futures = [pool.submit(action) for action in actions]
        return [future.result() for future in futures]
