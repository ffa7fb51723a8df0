"""Partition sizing helpers that avoid both idle cores and too many partial results."""

from pyspark.sql import DataFrame

# Per-core thresholds: the size below which Spark creates fewer splits than there are cores, and
# the size of a typical Parquet row group, which cannot be split across tasks.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# Up to this size, a single task is faster than a shuffle.
_TINY_INPUT_BYTES = 1024 * 1024

_MAX_SKETCHING_TASKS = 10_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and runs no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def coalesce_for_sketching(rows: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    Each task emits a sketch of many kilobytes per group, and a single task must merge all of a
    group's sketches. The cap keeps that merge from growing with the input.
    """
    return rows.coalesce(_MAX_SKETCHING_TASKS)


def coalesce_if_tiny(*inputs: DataFrame) -> tuple[DataFrame, ...]:
    """Coalesce tiny inputs to one partition each so they can be combined without a shuffle."""
    if sum(map(estimated_bytes, inputs)) > _TINY_INPUT_BYTES:
        return inputs
    return tuple(df.coalesce(1) for df in inputs)


def repartition_if_small(
    rows: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before work that costs far more than the scan.

    An input with enough splits to occupy the cluster is returned unchanged. So is a stream, whose
    size is unknown, unless ``reference_df`` provides a batch read of the same files.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = _leaves_cores_idle(
        rows if reference_df is None else reference_df, num_cores
    )
    return rows.repartition(num_cores) if is_underpartitioned else rows


def repartition_if_skewed(rows: DataFrame) -> DataFrame:
    """Like ``repartition_if_small``, but also repartition skewed inputs of any size.

    Use after a filter that may leave rows in only a few splits of a large table. A split is skewed
    if it has over twice the average rows per core. Counting reads only the filter columns.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimated_bytes(rows) < num_cores * _MIN_SPLIT_BYTES:
        return repartition_if_small(rows)
    split_counts_df = (
        rows.selectExpr("spark_partition_id() AS split").groupBy("split").count()
    )
    (is_skewed,) = split_counts_df.selectExpr(
        f"max(count) * {num_cores} > 2 * sum(count)"
    ).first()
    return rows.repartition(num_cores) if is_skewed else rows


def _leaves_cores_idle(rows: DataFrame, num_cores: int) -> bool:
    if rows.isStreaming:
        return False
    size_bytes = estimated_bytes(rows)
    if size_bytes < num_cores * _MIN_SPLIT_BYTES:
        return size_bytes > _TINY_INPUT_BYTES
    if size_bytes > num_cores * _ROW_GROUP_BYTES:
        return False
    return rows.selectExpr("spark_partition_id()").distinct().count() < num_cores / 2
