"""Range partitioning of records by key into shards of nearly equal byte size.

The quantiles of a byte-weighted sample provide splitters that divide the key space into many small
ranges. Each range is then measured exactly, and oversized ranges are resampled and split again, so
balance is guaranteed rather than probabilistic. A shard consists of consecutive ranges, and a
single shuffle moves each record to its range (based on Blelloch et al., "A Comparison
of Sorting Algorithms for the Connection Machine CM-2", 1991).

A record's *position* is its sort key (key, then id), so even a single hot key can be split. Its
*load* is the fraction of a range's capacity it uses, counting both its bytes and one row to sort.
"""

import json
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType

from batchwright.llm.arrays import lengths_to_offsets
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.session import shuffle_partitions
from batchwright.sources.scratch import Scratch, materialize

# Target half-full ranges so that few exceed their capacity.
_TARGET_LOAD = 0.5

# Caps the full ranges required by row count alone, which bounds the sample size and splitter count.
_MAX_RANGES_BY_ROWS = 1 << 15

_ADDED_COLUMNS = ("shard", "slot")


@dataclass(frozen=True)
class Ranges:
    """Key ranges with per-range statistics. ``number`` maps a ``position`` to its range id."""

    number: Column
    sizes: np.ndarray
    rows: np.ndarray
    loads: np.ndarray
    passes: int


def text_bytes(column: str) -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 if null) plus a separator."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long") + 1


def shard_records(
    records: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    id_column: str = "doc_id",
    *,
    tolerance: float = 0.01,
    range_rows: int = 250_000,
    oversampling: int = 16,
) -> DataFrame:
    """Add each record's 0-based ``shard`` and its ``slot``, a gapless 0-based index in the shard.

    Shards and slots are ordered by ``key`` (an integer or short string), nulls first, then by id.
    Each shard's total ``size`` is within ``tolerance`` of an even share, plus or minus one record.
    Equal keys are adjacent and are split only at shard boundaries. Tasks sort ranges of at most
    about ``range_rows``, and ``oversampling`` keys are sampled per splitter. Sampling is
    hash-based, so the result is independent of partitioning. ``records`` is read twice and must
    not change between reads.

    Null or negative sizes count as 0. A record larger than an even share is not split, which can
    leave shards empty, as can too few records. Duplicate rows and rows with a null id each get
    their own slot. Empty input produces empty output. Other columns are passed through, and
    existing ``shard`` and ``slot`` columns are replaced.
    """
    if min(num_shards, range_rows, oversampling) < 1 or not 0 < tolerance <= 1:
        raise ValueError(
            "counts must be positive, and the tolerance above 0 and at most 1"
        )
    key_type = records.select(key).schema[0].dataType
    if not isinstance(key_type, (IntegralType, StringType)):
        raise TypeError(
            f"the key must be an integer or a string, not {key_type.simpleString()}"
        )
    original_names = {f"column_{i}": name for i, name in enumerate(records.columns)}
    keyed_df = records.select(
        "*",
        F.make_valid_utf8(key) if isinstance(key_type, StringType) else key,
        F.col(id_column).cast("long"),
        F.greatest(size.cast("long"), F.lit(0)),
    ).toDF(*original_names, "key", "id", "size")
    with Scratch(records.sparkSession, "positions") as scratch:
        positioned_df, loads_df = _assign_positions(
            keyed_df, tolerance / num_shards, range_rows, scratch
        )
        ranges = find_ranges(loads_df, oversampling)

    shard_ids = _assign_balanced_partitions(
        ranges.sizes if ranges.sizes.any() else ranges.rows, num_shards
    )
    row_offsets = lengths_to_offsets(ranges.rows)
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    num_tasks = shuffle_partitions(records.sparkSession)
    index_in_range = F.expr(
        "row_number() OVER (PARTITION BY task, range ORDER BY position) - 1"
    )
    return (
        positioned_df.withColumn("range", ranges.number)
        .withColumn(
            "task",
            _lookup_by_range(
                _assign_balanced_partitions(ranges.loads, num_tasks), "int"
            ),
        )
        .repartitionById(num_tasks, "task")
        .select(
            *(
                F.col(c).alias(name)
                for c, name in original_names.items()
                if name.lower() not in _ADDED_COLUMNS
            ),
            _lookup_by_range(shard_ids, "int").alias("shard"),
            (_lookup_by_range(first_slots, "bigint") + index_in_range).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``shard_records`` to a new directory as Parquet, partitioned by shard.

    No additional shuffle is needed. Reading a shard's files in name order gives slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )


def find_ranges(loads_df: DataFrame, oversampling: int) -> Ranges:
    """Split ranges until each has a load of at most 1, excluding its highest-load position.

    ``loads_df`` has the ``size``, ``rows`` and ``load`` of each distinct ``position``.
    """
    splitters_type = ArrayType(loads_df.schema["position"].dataType)
    splitters_json, num_splitters = "[]", 0
    for passes in count():
        splitters = F.from_json(F.lit(splitters_json), splitters_type)
        range_id = _range_number(splitters, num_splitters)
        ranged_df = loads_df.withColumn("range", range_id)
        sum_exprs = {name: f"sum({name})" for name in ("size", "rows", "load")}
        range_stats = aggregate(
            ranged_df, ["range"], **sum_exprs, heaviest="max(load)"
        ).toArrow()
        totals = {
            name: np.zeros(num_splitters + 1, range_stats[name].to_numpy().dtype)
            for name in sum_exprs
        }
        range_ids = range_stats["range"].to_numpy()
        for name, values in totals.items():
            values[range_ids] = range_stats[name].to_numpy()
        is_oversized = np.zeros(num_splitters + 1, bool)
        is_oversized[range_ids] = (
            totals["load"][range_ids] - range_stats["heaviest"].to_numpy() > 1
        )
        if not is_oversized.any():
            return Ranges(range_id, *totals.values(), passes)

        sampled_df = _sample_splitters(
            ranged_df.filter(_lookup_by_range(is_oversized, "boolean")),
            oversampling,
            passes,
        )
        merged_df = sampled_df.select(
            F.sort_array(F.concat(F.collect_list("position"), splitters))
        )
        splitters_json, num_splitters = (
            merged_df.toDF("cuts").selectExpr("to_json(cuts)", "size(cuts)").first()
        )


def _assign_positions(
    keyed_df: DataFrame, range_fraction: float, range_rows: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``position`` column, and the load of each distinct position.

    Skewed (key, id) groups that would exceed a range's capacity get a unique serial number per row
    and are materialized.
    """
    totals_df = scratch.store(
        aggregate(keyed_df, ["key", "id"], size="sum(size)", rows="count(*)")
    )
    total_size, total_rows = (
        total or 1 for total in totals_df.selectExpr("sum(size)", "sum(rows)").first()
    )
    load_expr = f"size / {total_size * range_fraction}D + rows / {max(range_rows, total_rows / _MAX_RANGES_BY_ROWS)}D"
    is_skewed = f"rows > 1 AND {load_expr} > 1"
    join_key = "struct(key, id) AS crowd"
    skewed_keys = store_sized(totals_df.filter(is_skewed).selectExpr(join_key, "rows"))

    # explode() stops Spark from evaluating a local relation during planning, which would
    # reparse the splitters for every row.
    keyed_df, totals_df = (
        df.selectExpr("*", "explode(array(0L)) AS serial")
        for df in (keyed_df, totals_df)
    )
    if skewed_keys.size:
        joined_df = join_dimension(
            keyed_df.selectExpr("*", join_key), skewed_keys, ["crowd"]
        )
        serial = F.monotonically_increasing_id()
        skewed_df = materialize(
            joined_df.filter("rows IS NOT NULL").withColumn("serial", serial)
        )
        keyed_df = joined_df.filter("rows IS NULL").union(skewed_df)
        row_totals_df = skewed_df.withColumn("rows", F.lit(1)).select(totals_df.columns)
        totals_df = totals_df.filter(f"NOT ({is_skewed})").union(row_totals_df)
    position_expr = "struct(key, id, serial) AS position"
    loads_df = totals_df.selectExpr(
        position_expr, "size", "rows", f"{load_expr} AS load"
    )
    return keyed_df.selectExpr("*", position_expr), loads_df


def _sample_splitters(ranged_df: DataFrame, oversampling: int, seed: int) -> DataFrame:
    """Sample each ``range`` and return positions that split it into parts of the target load.

    Positions are sampled with probability proportional to load, and weighted by the average load
    per sample. A position above that average is always sampled, and weighted by its own load.
    """
    load_per_sample = f"{_TARGET_LOAD / oversampling}D"
    uniform_hash = (
        f"shiftrightunsigned(xxhash64({seed}, position), 11) / {float(2**53)}D"
    )
    weight = f"greatest(load, {load_per_sample})"
    window = "OVER (PARTITION BY range ORDER BY position)"
    part_expr = (
        f"floor((sum({weight}) {window} - {weight} / 2) / {_TARGET_LOAD}D) AS part"
    )
    sampled_df = ranged_df.filter(
        f"{uniform_hash} * {load_per_sample} < load"
    ).selectExpr("range", "position", part_expr)
    return sampled_df.selectExpr(
        "position", f"part > lag(part) {window} AS begins"
    ).filter("begins")


def _range_number(splitters: Column, num_splitters: int) -> Column:
    """Count the sorted splitters less than or equal to ``position`` using binary search."""

    def advance(acc: Column, step: Column) -> Column:
        can_advance = F.get(splitters, acc + step - 1) <= F.col("position")
        return F.when(can_advance, acc + step).otherwise(acc)

    steps = F.lit(
        [1 << bit for bit in reversed(range(max(num_splitters.bit_length(), 1)))]
    )
    return F.aggregate(steps, F.lit(0), advance)


def _assign_balanced_partitions(weights: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each consecutive range to the equal-weight partition that contains its midpoint."""
    midpoints = (lengths_to_offsets(weights) + weights / 2) / (weights.sum() or 1)
    return np.minimum((midpoints * num_partitions).astype(np.int64), num_partitions - 1)


def _lookup_by_range(values: np.ndarray, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values.tolist())), f"array<{element_type}>")[
        F.col("range")
    ]
