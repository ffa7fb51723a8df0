"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from batchwright.sources.folders import TemporaryFolder

_step_scratch: ContextVar["Scratch | None"] = ContextVar(
    "scratch of the running step", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a single machine may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


class Scratch(TemporaryFolder):
    """A new scratch folder, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, get_scratch_root(spark), f"batchwright-{label}")
        self._spark = spark

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def materialize(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Write ``df`` to scratch storage to truncate its lineage.

    The result lives as long as ``scratch``, or else the enclosing ``tidy_step`` or the application.
    """
    return (scratch or _step_scratch.get() or Scratch(df.sparkSession, "result")).store(
        df
    )


@contextmanager
def tidy_step(spark: SparkSession) -> Iterator[None]:
    """On exit, delete results this thread materialized in the block without an explicit scratch.

    Use this for steps that persist their output elsewhere before the block ends.
    """
    with Scratch(spark, "step") as scratch:
        token = _step_scratch.set(scratch)
        try:
            yield
        finally:
            _step_scratch.reset(token)
