"""Running NumPy and Arrow code inside Spark tasks, on bounded portions of rows."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchwright.llm.arrays import find_run_starts
from batchwright.sources.scratch import Scratch

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

CHUNK_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_batches(
    rows: DataFrame,
    function: Callable[..., Iterable[Columns]],
    schema: str,
    /,
    **arguments: Any,
) -> DataFrame:
    """Call ``function(batches, **arguments)`` in each task; it yields columns by name.

    A session that has not chosen a size for Arrow batches gets that of a portion. Spark's own is 64
    MB, of which a task holds several copies outside the heap.
    """
    spark = rows.sparkSession
    _ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, CHUNK_BYTES)
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function(batches, **arguments):
            yield pa.RecordBatch.from_pydict(columns, schema=layout)
        # A worker outlives its task, and would otherwise sit on its peak while it is idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def repartition_by_task(
    rows: DataFrame, task: str, tasks: int, order: Sequence[Column | str]
) -> DataFrame:
    """Send each row to the task that its integer column ``task`` names, and sort it there."""
    return rows.repartitionById(tasks, task).sortWithinPartitions(*order)


def get_partition_id() -> int:
    """Which partition the running task computes. It is the same when the task is run again."""
    return TaskContext.get().partitionId()


def groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Each run of rows with one integer ``key``, streamed.

    A group costs microseconds here, against about a millisecond in ``applyInArrow``.
    """

    def slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise([*find_run_starts(keys), len(keys)]):
                yield int(keys[start]), batch.slice(start, end - start)

    for value, run in groupby(slices(), itemgetter(0)):
        yield value, map(itemgetter(1), run)


def whole(batches: Batches) -> pa.RecordBatch:
    """All rows of a group whose size is known to be bounded."""
    parts = list(batches)
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def stored_bytes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()


def iter_chunks(
    batches: Batches,
    column: str,
    limit: int = CHUNK_BYTES,
    measure: Callable[[pa.Array], np.ndarray] = stored_bytes,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``limit`` bytes of ``column``, plus one row."""
    held, room = [], limit
    for batch in batches:
        ends = np.cumsum(measure(batch[column]) + _ROW_OVERHEAD_BYTES, dtype=np.int64)
        while len(ends) and ends[-1] >= room:
            taken = int(np.searchsorted(ends, room)) + 1
            yield pa.concat_batches([*held, batch[:taken]])
            held, room = [], limit
            batch = batch[taken:]
            ends = ends[taken:] - ends[taken - 1]
        if len(ends):
            held, room = [*held, batch], room - ends[-1]
    if held:
        yield pa.concat_batches(held)


def open_shared(path: str) -> pa.NativeFile:
    """Open a file by Spark's name for it. On a mounted file system it is mapped into memory."""
    files, name = _resolve_filesystem(path)
    return files.open_input_file(name)


@contextmanager
def create_shared(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a task can safely be run again."""
    files, parent = _resolve_filesystem(folder)
    files.create_dir(parent)
    draft = f"{parent}/.draft-{uuid.uuid4().hex}"
    with files.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    files.move(draft, f"{parent}/{name}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop each action's shuffle files when it ends, for steps that store results."""
    earlier = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, earlier)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive."""
    context = spark.sparkContext
    package = Path(__file__).parents[1]
    with _ship_lock:
        if context.applicationId in _shipped_app_ids or not package.is_dir():
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
            for module in package.rglob("*.py"):
                archive.write(module, module.relative_to(package.parent))
        folder = Scratch(spark, "code")
        name = f"{package.name}-{uuid.uuid4().hex}.zip"
        folder.create_file(name, content.getvalue())
        context.addPyFile(f"{folder.path}/{name}")
        _shipped_app_ids.add(context.applicationId)
