"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Document pieces are hashed into evenly sized buckets called lanes. A single task streams each lane
through a fixed number of open sequences, assigning every piece to the tightest fit. If a piece
fits none and the limit is reached, the fullest sequence is permanently closed (Csirik and Johnson,
"Bounded Space On-Line Bin Packing: Best Is Better than First", 2001).
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.arrays import concat_ranges
from batchwright.llm.corpus import select_id_and_text, tokenizer_path
from batchwright.llm.tasks import Batches, Columns, groups, map_batches, iter_chunks
from batchwright.llm.token_ids import encoder_for
from batchwright.llm.words import from_byte_buffers
from batchwright.session import shuffle_partitions

MAX_OPEN_BINS = 256

# Low bits of a sequence id reserved for the bin id. The remaining high bits hold the lane.
_SEQUENCE_BITS = 36


class OpenBins:
    """Up to ``limit`` open bins. Bit f of the bitset is set if a bin has exactly f free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._bitset = self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fit bin and return the bin id and the item's offset in it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into {self._capacity}"
            )
        if candidate_mask := self._bitset >> length:
            free_slots = length + _lowest_bit(candidate_mask)
            bin_id = self._take(free_slots)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_bit(self._bitset))
            free_slots, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_slots > length:
            self._put(free_slots - length, bin_id)
        return bin_id, self._capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bin_id = self._by_free[free_slots].pop()
        if not self._by_free[free_slots]:
            self._bitset ^= 1 << free_slots
        self._open -= 1
        return bin_id

    def _put(self, free_slots: int, bin_id: int) -> None:
        self._by_free[free_slots].append(bin_id)
        self._bitset |= 1 << free_slots
        self._open += 1


def tokenize_and_split(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    capacity: int,
    end_id: int,
    vocabulary: str = "byte_bpe_50k.json",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` offset in the document,
    ``length``, and ``ids`` as little-endian uint32 values. Only a document's first piece can be
    shorter than ``capacity``. ``vocabulary`` is a ``tokenizers`` file available on every executor.

    Null or empty text produces one piece containing only ``end_id``. Rows are not deduplicated.
    Empty input gives empty output, and other columns are ignored. No shuffle is required.
    """
    return map_batches(
        select_id_and_text(docs, id_column, text_column),
        _cut,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        path=tokenizer_path(vocabulary),
        capacity=capacity,
        end_id=end_id,
    )


def pack_pieces(
    pieces: DataFrame,
    num_docs: int,
    *,
    capacity: int,
    open_bins: int = MAX_OPEN_BINS,
    lane_documents: int = 32_768,
    longest_first: bool = False,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns pass through, but any
    that share a name with an added column are replaced. ``num_docs`` is the approximate document
    count, used to size the lanes; a task may process several lanes sequentially.

    Within a lane, pieces are ordered by a hash of their identifiers rather than by length, so the
    result is independent of input partitioning. ``longest_first`` instead sorts each batch of
    ``open_bins`` documents by descending length. With thousands of bins this saves about 1% of
    sequences, but the algorithm is no longer online.

    Duplicate rows are packed separately and numbered from 0 in ``copy``. Empty input gives empty
    output.
    """
    if min(capacity, open_bins, lane_documents) < 1:
        raise ValueError("capacity, open_bins and lane_documents must be positive")
    num_lanes = max(1, ceil(num_docs / lane_documents))
    num_tasks = min(num_lanes, shuffle_partitions(pieces.sparkSession))
    nested_df = pieces.drop("copy", "sequence_id", "offset").select(
        F.struct("*").alias("row")
    )
    piece_key = "row.doc_id, row.piece, row.length"
    copy_window = f"PARTITION BY task, lane, {piece_key} ORDER BY row.length"
    row_hash = F.expr(f"xxhash64({piece_key}, copy)")
    num_batches = max(1, ceil(num_docs / num_lanes / open_bins))
    sort_keys = (
        [F.pmod(row_hash, num_batches), F.desc("row.length"), row_hash]
        if longest_first
        else [row_hash]
    )
    sorted_df = (
        nested_df.selectExpr(
            "row", f"int(pmod(xxhash64({piece_key}), {num_lanes})) AS lane"
        )
        .selectExpr("*", f"lane % {num_tasks} AS task")
        .repartitionById(num_tasks, "task")
        .selectExpr("*", f"row_number() OVER ({copy_window}) - 1 AS copy")
        .sortWithinPartitions("lane", *sort_keys)
    )
    schema = f"{nested_df.schema.toDDL()}, copy int, sequence_id bigint, offset bigint"
    packed_df = map_batches(
        sorted_df, _pack, schema, capacity=capacity, open_bins=open_bins
    )
    return packed_df.select("row.*", "sequence_id", "offset", "copy")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``lengths``.

    The number of pieces in a sequence is bounded by its token capacity, so every group is small.
    """
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def _cut(batches: Batches, path: str, capacity: int, end_id: int) -> Iterator[Columns]:
    for batch in iter_chunks(batches, "text"):
        ids = encoder_for(path).encode(batch["text"])
        offsets = ids.offsets.to_numpy()
        tokens = np.insert(ids.values.to_numpy(), offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = doc_lengths[doc_indices] - capacity * (
            piece_counts[doc_indices] - 1 - piece_indices
        )
        lengths = np.minimum(ends, capacity)
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": from_byte_buffers(
                tokens, tokens.itemsize * np.cumsum([0, *lengths]), pa.binary()
            ),
        }


def _pack(batches: Batches, capacity: int, open_bins: int) -> Iterator[Columns]:
    for lane, lane_batches in groups(batches, "lane"):
        bins = OpenBins(capacity, open_bins)
        for batch in lane_batches:
            lengths = batch["row"].field("length").to_pylist()
            bin_ids, offsets = np.array(list(map(bins.place, lengths))).T
            yield {
                "row": batch["row"],
                "copy": batch["copy"],
                "sequence_id": (lane << _SEQUENCE_BITS) + bin_ids,
                "offset": offsets,
            }


def _lowest_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1
