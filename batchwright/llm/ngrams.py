"""Shuffle the word n-grams of a corpus to model shards for counting or lookup.

Each text is tokenized into its words plus a boundary token, which also serves as the context of
the first word. A token's *window* is a row of ids: the token, the preceding token, and so on.
Windows are shuffled in compressed blocks, which is far smaller and faster than one Spark row each.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.arrays import (
    find_run_starts,
    splitmix64,
    lengths_to_offsets,
    sum_by_row,
)
from batchwright.llm.tasks import (
    Batches,
    Columns,
    repartition_by_task,
    groups,
    map_batches,
    iter_chunks,
)
from batchwright.llm.words import TokenizerFn, split_words
from batchwright.operators.grouping import aggregate
from batchwright.session import shuffle_partitions

# Reserved token ids: padding for short windows, text boundaries, and out-of-vocabulary words.
NOTHING, BOUNDARY, UNKNOWN = 0, 1, 2
FIRST_WORD = 3

LOOKUPS_SCHEMA = "task int, shard int, windows binary, runs binary"
PARTIAL_SUMS_SCHEMA = "task int, sums binary"

# Document ids and a matrix with one row of sums per id.
Sums = tuple[np.ndarray, np.ndarray]

_MAX_UNPACKED_BYTES = 12 << 20
_MAX_BUFFERED_SUMS = 500_000


@dataclass(frozen=True)
class ShardLayout(ABC):
    """A model's scheme for assigning word ids and sharding n-grams.

    ``listed`` holds word hashes from ``splitter``. These words get small sequential ids, in order.
    """

    order: int
    shards: int
    listed: np.ndarray

    splitter = staticmethod(split_words)

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError("the order must be at least 2")

    @abstractmethod
    def unlisted_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return the fallback id for each word hash, used if the word is not in ``listed``."""

    @abstractmethod
    def shard_keys(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's shard key. Windows with equal keys go to the same shard."""

    def shard_of(self, windows: np.ndarray) -> np.ndarray:
        return (splitmix64(self.shard_keys(windows)) % np.uint64(self.shards)).astype(
            np.int32
        )

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._places.get_indexer(hashes)
        listed_ids = (indices + FIRST_WORD).astype(np.uint64)
        return np.where(indices < 0, self.unlisted_ids(hashes), listed_ids)

    def windows(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window of every token and the token count of each text."""
        words = self.splitter(texts)
        ids = self.ids_of(words.distinct)
        tokens = np.insert(ids[words.places], np.cumsum(words.per_text), BOUNDARY)
        columns = [tokens, np.roll(tokens, 1)]
        for lag in range(2, self.order):
            columns.append(
                np.where(columns[-1] > BOUNDARY, np.roll(tokens, lag), NOTHING)
            )
        return np.column_stack(columns), words.per_text + 1

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.listed)


@dataclass(frozen=True)
class Lanes:
    """Skew-aware partitioner that gives each shard a task range proportional to its lookup load.

    A hot shard spans many tasks, and its lookups are split across them by document id.
    """

    edges: np.ndarray
    tasks: int

    @classmethod
    def of(cls, loads: np.ndarray, num_tasks: int) -> "Lanes":
        cumulative_loads = np.cumsum([0, *(loads + 1)])
        return cls(cumulative_loads / (cumulative_loads[-1] + 1) * num_tasks, num_tasks)

    def task_of(self, shards: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        hash_fractions = (splitmix64(doc_ids) >> 32) / 2**32
        return (
            self.edges[shards] + hash_fractions * np.diff(self.edges)[shards]
        ).astype(np.int32)


@dataclass(frozen=True)
class LookupBatch:
    """Windows to look up in one shard, with run-length encoded document ids."""

    windows: np.ndarray
    doc_ids: np.ndarray
    lengths: np.ndarray

    def summed(self, *values: np.ndarray) -> Sums:
        """Sum per-window values over each run and return the document ids with their sums."""
        starts = lengths_to_offsets(self.lengths)
        return self.doc_ids, np.column_stack(
            [np.add.reduceat(v, starts) for v in values]
        )


def pack(*columns: np.ndarray) -> bytes:
    """Compress rows of 64-bit integers, given as columns or matrices, into a single block."""
    return pack_runs(np.zeros(1, np.int64), *columns)[0]


def pack_runs(starts: np.ndarray, *columns: np.ndarray) -> list[bytes]:
    """Split the rows at ``starts`` and compress each run into its own block."""
    records = np.column_stack(
        [column.astype(np.uint64, copy=False) for column in columns]
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(run.T.tobytes()) for run in np.split(records, starts)[1:]]


def unpack(blocks: pa.BinaryArray, width: int) -> np.ndarray:
    """Decompress one or more blocks into a single matrix."""
    buffers = map(zstandard.ZstdDecompressor().decompress, blocks.to_pylist())
    return np.hstack(
        [np.frombuffer(buffer, np.uint64).reshape(width, -1) for buffer in buffers]
    ).T


def pack_narrow(starts: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """Compress an id matrix like ``pack_runs``, but more compactly if most ids fit in 32 bits.

    A block contains the row count, then each id plus 1 split into byte planes, then the full
    64-bit values of any ids that overflow. Those ids are marked with 0 in the byte planes.
    """
    is_wide = ids >= np.iinfo(np.uint32).max
    codes = np.where(is_wide, 0, ids + 1).astype(np.uint32, order="C").view(np.uint8)
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(
            int(end - start).to_bytes(8, "little")
            + codes[start:end].T.copy().tobytes()
            + ids[start:end][is_wide[start:end]].tobytes()
        )
        for start, end in pairwise([*starts, len(ids)])
    ]


def unpack_narrow(blocks: pa.BinaryArray, width: int) -> np.ndarray:
    """Decompress one or more ``pack_narrow`` blocks into a single matrix."""
    planes, wide_buffers = [], []
    for buffer in map(zstandard.ZstdDecompressor().decompress, blocks.to_pylist()):
        size = 4 * width * int.from_bytes(buffer[:8], "little")
        planes.append(np.frombuffer(buffer, np.uint8, size, 8).reshape(width, 4, -1))
        wide_buffers.append(buffer[8 + size :])
    low_plane, *high_planes = np.concatenate(planes, axis=2).swapaxes(0, 1)
    codes = low_plane.astype(np.uint32)
    for byte_index, plane in enumerate(high_planes, 1):
        codes |= plane.astype(np.uint32) << 8 * byte_index
    ids = codes.T - np.uint64(1)
    ids[codes.T == 0] = np.frombuffer(b"".join(wide_buffers), np.uint64)
    return ids


def iter_unpacked_chunks(
    batches: Batches, column: str, width: int
) -> Iterator[np.ndarray]:
    """Decompress a column of blocks and yield its rows as matrices of bounded size."""
    for batch in iter_chunks(batches, column, _MAX_UNPACKED_BYTES, _get_unpacked_sizes):
        yield unpack(batch[column], width)


def find_most_common_words(
    texts: DataFrame, limit: int, least: int = 1, splitter: TokenizerFn = split_words
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the total token count and the hashes and counts of the top ``limit`` words.

    Words are sorted by descending count. If ``least`` is above 1, the counts are lower bounds:
    each chunk of text omits the words that occur fewer than ``least`` times in it.
    """
    partial_counts = map_batches(
        texts.select("text"),
        _count_words,
        "word bigint, n bigint",
        least=least,
        splitter=splitter,
    )
    word_counts = aggregate(partial_counts, ["word"], n="sum(n)").orderBy(
        F.desc("n"), "word"
    )
    top_words = word_counts.limit(limit + 1).toArrow()
    counts = top_words["n"].to_numpy()
    return (
        int(counts[:1].sum()),
        top_words["word"][1:].to_numpy().view(np.uint64),
        counts[1:],
    )


def repartition_by_shard(
    df: DataFrame, layout: ShardLayout, *sort_columns: str
) -> DataFrame:
    """Assign shards to tasks round-robin, sorted so each task processes one shard at a time."""
    num_tasks = min(layout.shards, shuffle_partitions(df.sparkSession))
    assigned_df = df.selectExpr("*", f"shard % {num_tasks} AS task")
    return repartition_by_task(assigned_df, "task", num_tasks, ["shard", *sort_columns])


def shuffle_partial_counts(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Pre-aggregate and shuffle window counts, with at least one ``counts`` block per ``shard``."""
    counts_df = map_batches(
        texts.select("text"), _count, "shard int, counts binary", layout=layout
    )
    return repartition_with_all_shards(counts_df, layout)


def repartition_with_all_shards(df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Add an empty ``counts`` block for every ``shard``, then repartition by shard."""
    empty_block = F.lit(pack(np.empty((0, layout.order + 1))))
    shards_df = df.sparkSession.range(0, layout.shards, 1, 1).select(
        F.expr("int(id)"), empty_block
    )
    return repartition_by_shard(df.union(shards_df), layout)


def merge_shard_counts(
    batches: Batches, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard with its distinct windows and their total counts.

    Memory use scales with the number of distinct windows, not with the number of duplicates.
    """
    for shard, shard_batches in groups(batches, "shard"):
        yield shard, *_merge_count_blocks(shard_batches, order)


def route_lookups(
    windows: np.ndarray,
    doc_ids: np.ndarray,
    layout: ShardLayout,
    lanes: Lanes,
    narrow: bool = False,
) -> Columns:
    """Build ``LOOKUPS_SCHEMA`` rows routing each window and document id to a task for its shard."""
    shards = layout.shard_of(windows)
    tasks = lanes.task_of(shards, doc_ids)
    # Task ids are monotonic in shard id, so their sum uniquely identifies each (task, shard) pair.
    block_keys = (tasks + shards).astype(
        np.min_scalar_type(lanes.tasks + layout.shards)
    )
    order = np.argsort(block_keys, kind="stable")
    block_keys = block_keys[order]
    doc_ids = doc_ids[order]
    block_starts = find_run_starts(block_keys)
    run_starts = find_run_starts(block_keys, doc_ids)
    lengths = np.diff(run_starts, append=len(order))
    return {
        "task": tasks[order[block_starts]],
        "shard": shards[order[block_starts]],
        "windows": (pack_narrow if narrow else pack_runs)(
            block_starts, windows.take(order, axis=0)
        ),
        "runs": pack_runs(
            np.searchsorted(run_starts, block_starts), doc_ids[run_starts], lengths
        ),
    }


def unpack_lookups(
    batches: Batches, order: int, narrow: bool = False
) -> Iterator[LookupBatch]:
    """Decode ``LOOKUPS_SCHEMA`` rows in bounded chunks. ``narrow`` must match ``route_lookups``."""
    decode, max_bytes = (
        (unpack_narrow, _MAX_UNPACKED_BYTES // 2)
        if narrow
        else (unpack, _MAX_UNPACKED_BYTES)
    )
    for batch in iter_chunks(batches, "windows", max_bytes, _get_unpacked_sizes):
        doc_ids, lengths = unpack(batch["runs"], 2).astype(np.int64).T
        yield LookupBatch(decode(batch["windows"], order), doc_ids, lengths)


def route_partial_sums(
    partial_sums: Iterable[Sums], num_tasks: int
) -> Iterator[Columns]:
    """Combine a task's sums into ``PARTIAL_SUMS_SCHEMA`` rows, routed by document id hash."""
    for doc_ids, sums in _sum_by_document(partial_sums):
        target_tasks = splitmix64(doc_ids) % np.uint64(num_tasks)
        order = np.lexsort((doc_ids, target_tasks))
        starts = find_run_starts(target_tasks[order])
        blocks = pack_runs(starts, doc_ids[order], sums[order].view(np.uint64))
        yield {"task": target_tasks[order[starts]], "sums": blocks}


def aggregate_partial_sums(
    df: DataFrame, num_tasks: int, names: Sequence[str]
) -> DataFrame:
    """Reduce ``PARTIAL_SUMS_SCHEMA`` rows to one per ``doc_id``, with a double column per name."""
    schema = ", ".join(["doc_id bigint", *(f"{name} double" for name in names)])
    sums_df = map_batches(
        df.repartitionById(num_tasks, "task"), _add_up, schema, names=names
    )
    return aggregate(sums_df, ["doc_id"], **{name: f"sum({name})" for name in names})


def _add_up(batches: Batches, names: Sequence[str]) -> Iterator[Columns]:
    chunks = iter_unpacked_chunks(batches, "sums", 1 + len(names))
    partial_sums = (
        (chunk[:, 0].view(np.int64), chunk[:, 1:].view(np.float64)) for chunk in chunks
    )
    for doc_ids, sums in _sum_by_document(partial_sums):
        yield {"doc_id": doc_ids, **dict(zip(names, sums.T, strict=True))}


def _sum_by_document(partial_sums: Iterable[Sums]) -> Iterator[Sums]:
    """Sum rows by document id, flushing whenever the buffer reaches its row limit."""

    def aggregate_buffer() -> Sums:
        doc_ids, sums = map(np.concatenate, zip(*buffer, strict=True))
        unique_ids, totals = sum_by_row(
            doc_ids.view(np.uint64)[:, None], sums.astype(np.float64)
        )
        return unique_ids.ravel().view(np.int64), totals

    buffer, num_rows = [], 0
    for chunk in partial_sums:
        buffer.append(chunk)
        if (num_rows := num_rows + len(chunk[0])) >= _MAX_BUFFERED_SUMS:
            yield aggregate_buffer()
            buffer, num_rows = [], 0
    if num_rows:
        yield aggregate_buffer()


def _get_unpacked_sizes(blocks: pa.BinaryArray) -> np.ndarray:
    return np.fromiter(map(zstandard.frame_content_size, blocks.to_pylist()), np.int64)


def _merge_count_blocks(batches: Batches, order: int) -> tuple[np.ndarray, np.ndarray]:
    def drain_and_aggregate() -> tuple[np.ndarray, np.ndarray]:
        records = np.concatenate(buffer)
        buffer.clear()
        return sum_by_row(records[:, :-1], records[:, -1])

    buffer = []
    for batch in iter_chunks(
        batches, "counts", _MAX_UNPACKED_BYTES, _get_unpacked_sizes
    ):
        if buffer and sum(map(len, buffer)) > 3 * len(buffer[0]):
            buffer.append(np.column_stack(drain_and_aggregate()))
        buffer.append(unpack(batch["counts"], order + 1))
    windows, counts = drain_and_aggregate()
    return windows, counts.view(np.int64)


def _count_words(
    batches: Batches, least: int, splitter: TokenizerFn
) -> Iterator[Columns]:
    """Yield word counts per chunk. A null-word row holds the token total, so it ranks first."""
    for batch in iter_chunks(batches, "text"):
        words = splitter(batch["text"])
        counts = np.bincount(words.places)
        yield {
            "word": words.distinct[counts >= least].view(np.int64),
            "n": counts[counts >= least],
        }
        yield {"word": [None], "n": [len(words.places) + len(batch)]}


def _count(batches: Batches, layout: ShardLayout) -> Iterator[Columns]:
    for batch in iter_chunks(batches, "text"):
        windows, _ = layout.windows(batch["text"])
        windows, counts = sum_by_row(windows, np.ones(len(windows), np.uint64))
        shards = layout.shard_of(windows)
        order = np.argsort(
            shards.astype(np.min_scalar_type(layout.shards)), kind="stable"
        )
        starts = find_run_starts(shards[order])
        blocks = pack_runs(starts, windows.take(order, axis=0), counts[order])
        yield {"shard": shards[order[starts]], "counts": blocks}
