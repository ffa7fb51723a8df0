"""Two-stage shuffle of integer rows that keeps blocks large when there are very many shards.

A chunk of text has under a million tokens. Splitting it across 200,000 shards would give blocks of
three or four rows, whose overhead far exceeds their payload. Instead, the n shards are divided into
sqrt(n) groups called *districts*. A map task emits one bundle per district, and a relay task merges
the bundles of many map tasks before splitting them by shard. Neither stage produces more than
about a thousand blocks per chunk, even with a million shards.
"""

import zlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from batchwright.llm.arrays import find_run_starts
from batchwright.llm.ngrams import Lanes, pack_runs, iter_unpacked_chunks
from batchwright.llm.tasks import (
    Batches,
    Columns,
    repartition_by_task,
    groups,
    map_batches,
)

DIRECT_SHARDS_KEY = "spark.batchwright.directShards"

BUNDLES_SCHEMA = "task int, district int, bundle binary"
BLOCKS_SCHEMA = "shard int, block binary"


def needs_relay(spark: SparkSession, num_shards: int) -> bool:
    """Return whether small-block overhead at this shard count outweighs a second shuffle."""
    return num_shards > int(spark.conf.get(DIRECT_SHARDS_KEY, "16384"))


def build_bundles(lanes: Lanes, shards: np.ndarray, *columns: np.ndarray) -> Columns:
    """Build ``BUNDLES_SCHEMA`` rows that route each row of ``columns`` to its shard's district.

    Each bundle's checksum is used to sample one of its rows, whose shard determines the task. This
    spreads a hot district across all the relay tasks that ``lanes`` assigns to its shards.
    """
    districts = (shards // isqrt(len(lanes.edges))).astype(np.uint16)
    order, starts, bundles = _pack_blocks_by_key(districts, *columns)
    checksums = np.fromiter(map(zlib.crc32, bundles), np.int64)
    sampled_rows = order[starts + checksums % np.diff(starts, append=len(order))]
    tasks = lanes.task_of(shards[sampled_rows], checksums)
    return {"task": tasks, "district": districts[sampled_rows], "bundle": bundles}


def by_first_column(records: np.ndarray) -> Columns:
    """Pack a district's records into one ``BLOCKS_SCHEMA`` row per shard.

    The first column holds the shard id and is dropped from the packed blocks.
    """
    shards = records[:, 0]
    order, starts, blocks = _pack_blocks_by_key(
        (shards - shards.min()).astype(np.uint16), records[:, 1:]
    )
    return {"shard": shards[order[starts]], "block": blocks}


def relay_bundles(
    bundles: DataFrame,
    lanes: Lanes,
    width: int,
    address: Callable[[np.ndarray], Columns] = by_first_column,
    schema: str = BLOCKS_SCHEMA,
) -> DataFrame:
    """Group bundles of ``width`` columns by district and route each row chunk with ``address``."""
    shuffled_df = repartition_by_task(bundles, "task", lanes.tasks, ["district"])
    return map_batches(shuffled_df, _forward, schema, width=width, address=address)


def _forward(
    batches: Batches, width: int, address: Callable[[np.ndarray], Columns]
) -> Iterator[Columns]:
    for _, bundles in groups(batches, "district"):
        yield from map(address, iter_unpacked_chunks(bundles, "bundle", width))


def _pack_blocks_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Sort rows by key and return the sort indices, plus each key's start offset and block."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return (
        order,
        starts,
        pack_runs(starts, *(column.take(order, axis=0) for column in columns)),
    )
