"""Skew-resistant joins between a large DataFrame and a dimension table of any size."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    StringType,
    StructType,
)

from batchwright.session import broadcast_limit, shuffle_partitions
from batchwright.sources.inline import create_literal_df
from batchwright.sources.scratch import Scratch, materialize

# A key is hot, and gets salted, once its rows exceed a quarter of the average partition.
_SALTS_PER_PARTITION = 4
_BYTES_PER_VALUE = 16


@dataclass(frozen=True)
class Sized:
    """A DataFrame with an upper estimate of its in-memory size in bytes (0 if empty)."""

    rows: DataFrame
    size: int

    def renamed(self, *columns: str) -> "Sized":
        return Sized(self.rows.toDF(*columns), self.size)

    def selecting(self, *columns: str) -> "Sized":
        """Select ``columns``, each of which must be no larger than an existing column."""
        return Sized(self.rows.selectExpr(*columns), self.size * len(columns))


def total_bytes_expr(df: DataFrame) -> str:
    """Build a SQL aggregate for the uncompressed size of ``df``, which file sizes understate."""
    length_exprs = [
        f"coalesce(octet_length(CAST({field.name} AS string)), 0)"
        for field in df.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, StructType, ArrayType, MapType)
        )
    ]
    fixed_bytes = f"{_BYTES_PER_VALUE * (len(df.columns) + 1)}L"
    return f"coalesce(sum({' + '.join([fixed_bytes, *length_exprs])}), 0)"


def measure_size(df: DataFrame) -> Sized:
    """Measure the size of ``df``. This takes an extra scan, so it should be cheap to read."""
    return Sized(df, df.selectExpr(total_bytes_expr(df)).first()[0])


def store_sized(df: DataFrame, scratch: Scratch | None = None) -> Sized:
    """Materialize and measure ``df`` in one pass, by default keeping it until the app ends."""
    observation = Observation()
    observed_df = df.observe(observation, F.expr(f"{total_bytes_expr(df)} AS size"))
    return Sized(materialize(observed_df, scratch), observation.get["size"])


def join_dimension(
    df: DataFrame, dimension: Sized, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a dimension with few rows per key. ``how`` is "left" or "inner".

    A dimension within the broadcast limit is broadcast. A larger one uses a sort-merge join, after
    a scan of the join keys to detect skew. Each hot key is salted in proportion to its row count,
    and only its matching dimension rows are replicated, once per salt.
    """
    if dimension.size <= broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(dimension.rows), list(on), how)
    return _salted_join(df, dimension.rows, on, how)


def choose_join_hint(keys_df: DataFrame, num_tasks: int) -> str:
    """Choose the hint for joining wide rows to evenly distributed keys in ``num_tasks`` tasks.

    A shuffle hash join avoids sorting the wide rows but cannot spill, so it is only chosen when
    the measured size of ``keys_df`` per task is within the broadcast limit.
    """
    fits_in_memory = measure_size(keys_df).size <= num_tasks * broadcast_limit(
        keys_df.sparkSession
    )
    return "shuffle_hash" if fits_in_memory else "merge"


def _salted_join(
    df: DataFrame, dimension_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash_expr = f"xxhash64({', '.join(on)}) AS _key_hash"
    hot_keys = _find_hot_keys(df.selectExpr(key_hash_expr))
    if not hot_keys:
        return df.join(dimension_df.hint("merge"), list(on), how)

    hot_keys_df = F.broadcast(
        create_literal_df(df.sparkSession, hot_keys, "_key_hash bigint, _pieces bigint")
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        tagged_df = side_df.selectExpr("*", key_hash_expr).join(
            hot_keys_df, "_key_hash", "left"
        )
        return tagged_df.selectExpr(
            "* EXCEPT (_key_hash, _pieces)", f"{salt_expr} AS _salt"
        )

    # Include the input partition ID in the hash so that exact duplicates can get different salts.
    hash_columns = [
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    row_hash_expr = f"xxhash64({', '.join(['spark_partition_id()', *hash_columns])})"
    salted_df = add_salt(df, f"IF(_pieces IS NULL, 0, pmod({row_hash_expr}, _pieces))")
    replicated_df = add_salt(
        dimension_df, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(hashes_df: DataFrame) -> list[dict[str, int]]:
    """Return the hash and salt count of each hot key, up to four keys per shuffle partition."""
    num_buckets = _SALTS_PER_PARTITION * shuffle_partitions(hashes_df.sparkSession)
    observation = Observation()
    counts_df = (
        hashes_df.observe(observation, F.expr("count(*) AS total"))
        .groupBy("_key_hash")
        .count()
    )
    top_keys = counts_df.orderBy(F.desc("count")).limit(num_buckets).collect()
    if not top_keys:
        return []
    rows_per_bucket = ceil(observation.get["total"] / num_buckets)
    return [
        {"_key_hash": key_hash, "_pieces": ceil(count / rows_per_bucket)}
        for key_hash, count in top_keys
        if count > rows_per_bucket
    ]
