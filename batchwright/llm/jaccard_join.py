"""A self-join of documents on the Jaccard similarity of their word n-grams.

Documents with identical shingle sets are deduplicated into one set. Chosen Path hashing assigns
similar sets to leaf buckets, which are compared by brute force, one tile (a pair of blocks) at a
time: MinHash sketches select candidates, which are then verified exactly against their texts. Each
pair is compared only in the first leaf that contains both sets, so a tile can count its links
locally and emit one row per set, and pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from batchwright.llm.arrays import (
    hash_rows,
    find_run_starts,
    splitmix64,
    lengths_to_offsets,
)
from batchwright.llm.chosen_paths import (
    NUM_MINHASHES,
    shared_token_pmf,
    assign_leaf_buckets,
)
from batchwright.llm.corpus import select_id_and_text
from batchwright.llm.leaf_tiles import (
    build_all_tiles,
    build_fringe_tiles,
    explode_leaf_members,
    build_spanning_tiles,
)
from batchwright.llm.tasks import (
    Batches,
    Columns,
    repartition_by_task,
    groups,
    map_batches,
    iter_chunks,
    releasing_shuffles,
    whole,
)
from batchwright.llm.words import to_byte_buffers, split_words
from batchwright.operators.components import label_groups
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.session import shuffle_partitions
from batchwright.sources.scratch import Scratch, materialize

_MINHASH_MULTIPLIERS = splitmix64(np.arange(NUM_MINHASHES)) | np.uint64(1)
_SHINGLE_BATCH_SIZE = 2048

# Fraction of the false-negative budget given to the sketch filter; bucketing gets the rest.
_SKETCH_SHARE = 0.01

# Up to this many blocks, comparing a whole leaf is cheaper than first finding its largest cluster.
_SMALL_LEAF_BLOCKS = 16


def cluster_by_jaccard(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    leaf_sets: int = 256,
    seed: int = 0,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for every row.

    Two rows are linked if their shingle sets have a Jaccard similarity of at least ``threshold``.
    A cluster is a connected component, identified by its smallest id. Every link is verified
    exactly. A pair at the threshold is found with probability at least ``recall``, more similar
    pairs with higher probability, and identical sets always. The result does not depend on
    partitioning.

    If ``count_links`` is false, the last column is ``is_linked``. The clusters are the same, but a
    large group of near-duplicates then takes linear rather than quadratic time.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms
    one shingle. A row with no words or a null id has no links and is its own cluster. Repeated
    rows are treated like any other duplicates, and long texts are not truncated. Empty input
    produces empty output, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column)
    sketch_miss_rate = (1 - recall) * _SKETCH_SHARE
    with releasing_shuffles(spark), Scratch(spark, "jaccard") as scratch:
        schema = "doc_id bigint, digest binary, size bigint, tokens array<int>, sketch binary"
        sketches = scratch.store(
            map_batches(texts, _sketch, schema, width=shingle_words)
        )
        distinct_sets = aggregate(
            sketches.filter("size > 0 AND doc_id IS NOT NULL"),
            ["digest", "size", "tokens", "sketch"],
            set_id="min(doc_id)",
            copies="count(*)",
        )
        sets = scratch.store(distinct_sets)
        leaves = assign_leaf_buckets(
            sets, threshold, recall + sketch_miss_rate, leaf_sets, seed, scratch
        )
        bucketed_sets = sets.drop("digest", "tokens").join(leaves, "set_id")

        find_links = partial(
            _find_tile_links,
            texts=texts,
            threshold=threshold,
            least_shared=int(
                np.searchsorted(shared_token_pmf(threshold).cumsum(), sketch_miss_rate)
            ),
            width=shingle_words,
            scratch=scratch,
        )
        if count_links:
            links = find_links(build_all_tiles(explode_leaf_members(bucketed_sets)))
        else:
            links = _find_spanning_links(
                explode_leaf_members(scratch.store(bucketed_sets)), find_links, scratch
            )

        assignments = store_sized(_get_cluster_assignments(sets, links), scratch)
        doc_digests = sketches.selectExpr(
            "doc_id", "IF(doc_id IS NULL, NULL, digest) AS digest"
        )
        return materialize(
            join_dimension(doc_digests, assignments, ["digest"]).selectExpr(
                "doc_id",
                "coalesce(class_id, doc_id) AS class_id",
                (
                    "coalesce(links, 0) AS n_links"
                    if count_links
                    else "isnotnull(links) AS is_linked"
                ),
            )
        )


def build_shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles."""
    words = split_words(texts)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    ends = np.repeat(np.cumsum(words.per_text), width)
    padded = np.insert(words.distinct[words.places], ends, 0)
    hashes = hash_rows(np.lib.stride_tricks.sliding_window_view(padded, width))
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    sets = []
    for start, count in zip(
        lengths_to_offsets(words.per_text + width), counts, strict=True
    ):
        sorted_hashes = np.sort(hashes[start : start + count])
        sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return sets


def count_pairwise_overlaps(elements: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """Return the intersection size of each pair of the sets concatenated in ``elements``."""
    _, element_ids, frequencies = np.unique(
        elements, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[element_ids]
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    batch_ids, columns = np.divmod(
        np.cumsum(frequencies > 1)[element_ids[is_shared]] - 1, _SHINGLE_BATCH_SIZE
    )
    overlaps = np.zeros((len(sizes), len(sizes)))
    order = np.argsort(batch_ids, kind="stable")
    for indices in np.split(order, find_run_starts(batch_ids[order]))[1:]:
        incidence = np.zeros((len(sizes), columns[indices].max() + 1), np.float32)
        incidence[rows[indices], columns[indices]] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _find_tile_links(
    tiles: DataFrame,
    texts: DataFrame,
    threshold: float,
    least_shared: int,
    width: int,
    scratch: Scratch,
) -> DataFrame:
    """Materialize each tile's linked ``set_id`` rows with their local ``leader`` and ``links``."""
    candidates = map_batches(
        _repartition_by_tile(tiles),
        _compare_sketches,
        "tile bigint, set_id bigint, copies bigint, partners binary",
        threshold=threshold,
        least_shared=least_shared,
    )
    with_texts = join_dimension(
        texts.toDF("set_id", "text"),
        store_sized(candidates, scratch),
        ["set_id"],
        "inner",
    )
    schema = "set_id bigint, leader bigint, links bigint"
    return scratch.store(
        map_batches(
            _repartition_by_tile(with_texts),
            _compare_texts,
            schema,
            threshold=threshold,
            width=width,
        )
    )


def _find_spanning_links(
    members: DataFrame, find_links: Callable[[DataFrame], DataFrame], scratch: Scratch
) -> DataFrame:
    """Find enough links to connect every cluster.

    A few tiles of a large leaf connect most of its near-duplicates. More links among those cannot
    change the clusters, so only pairs that involve the leaf's other sets remain to be compared.
    """
    small_leaves, large_leaves = (
        members.filter(f"blocks {op} {_SMALL_LEAF_BLOCKS}") for op in ("<=", ">")
    )
    if large_leaves.isEmpty():
        return find_links(build_all_tiles(small_leaves))
    spanning_links = find_links(build_spanning_tiles(large_leaves))
    fringe_tiles = build_fringe_tiles(
        _with_cluster_ids(large_leaves, spanning_links), scratch
    )
    return spanning_links.union(
        find_links(build_all_tiles(small_leaves).union(fringe_tiles))
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition by tile into a fixed number of tasks, as rows are CPU-heavy for their size."""
    num_tasks = shuffle_partitions(df.sparkSession)
    with_task_ids = df.selectExpr("*", f"int(pmod(tile, {num_tasks})) AS task")
    return repartition_by_task(with_task_ids, "task", num_tasks, ["tile", "set_id"])


def _with_cluster_ids(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add each set's connected component as ``class_id`` and its total link count as ``links``."""
    link_counts = aggregate(links, ["set_id"], links="sum(links)")
    clusters = label_groups(
        link_counts, "set_id", links.select("set_id", "leader"), "set_id"
    )
    return sets.join(clusters, "set_id", "left").selectExpr(
        *sets.columns,
        "coalesce(representative, set_id) AS class_id",
        "coalesce(links, 0) AS links",
    )


def _get_cluster_assignments(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``class_id`` and ``links`` for each set with exact or near duplicates."""
    return (
        _with_cluster_ids(sets, links)
        .selectExpr("digest", "class_id", "links + copies - 1 AS links")
        .filter("links > 0")
    )


def _sketch(batches: Batches, width: int) -> Iterator[Columns]:
    for batch in iter_chunks(batches, "text"):
        sets = build_shingle_sets(batch["text"], width)
        signatures = np.full(
            (len(sets), NUM_MINHASHES), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(signatures, sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = np.outer(
                    _MINHASH_MULTIPLIERS, shingles[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        yield {
            "doc_id": batch["doc_id"],
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "size": list(map(len, sets)),
            "tokens": list(signatures.astype(np.int32)),
            "sketch": list(map(bytes, splitmix64(signatures).astype(np.uint8))),
        }


def _iter_tiles(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each tile with its rows deduplicated by ``set_id``."""
    for tile, rows in groups(batches, "tile"):
        members = whole(rows)
        run_starts = find_run_starts(members["set_id"].to_numpy())
        yield tile, (
            members if len(run_starts) == len(members) else members.take(run_starts)
        )


def _compare_sketches(
    batches: Batches, threshold: float, least_shared: int
) -> Iterator[Columns]:
    """Yield the candidate sets of each tile, each with a bitmap of its candidate matches."""
    for tile, members in _iter_tiles(batches):
        side = members["side"].to_numpy()
        size = members["size"].to_numpy()
        earlier = members["earlier"]
        is_candidate = (
            count_pairwise_overlaps(
                earlier.flatten().to_numpy(), np.diff(earlier.offsets.to_numpy())
            )
            == 0
        )
        is_candidate &= np.equal.outer(side, -side)
        is_candidate &= (
            np.minimum.outer(size, size) / np.maximum.outer(size, size) >= threshold
        )
        is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            continue

        sketches = to_byte_buffers(members["sketch"])[0].reshape(-1, NUM_MINHASHES)
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            columns = np.flatnonzero(is_candidate[row])
            matches = (sketches[columns] == sketches[row]).view(np.uint8)
            is_candidate[row, columns] = (
                matches.sum(axis=1, dtype=np.uint8) >= least_shared
            )
        candidates = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
        if len(candidates):
            yield {
                "tile": [tile] * len(candidates),
                "set_id": members["set_id"].to_numpy()[candidates],
                "copies": members["copies"].to_numpy()[candidates],
                "partners": list(
                    map(
                        bytes,
                        np.packbits(is_candidate[candidates][:, candidates], axis=1),
                    )
                ),
            }


def _compare_texts(batches: Batches, threshold: float, width: int) -> Iterator[Columns]:
    """Yield each tile's linked sets with their linked document count and component's minimum id."""
    for _, members in _iter_tiles(batches):
        bitmaps = to_byte_buffers(members["partners"])[0].reshape(len(members), -1)
        is_candidate = np.unpackbits(bitmaps, axis=1, count=len(members)).astype(bool)
        sets = build_shingle_sets(members["text"], width)
        sizes = list(map(len, sets))
        overlaps = count_pairwise_overlaps(np.concatenate(sets), sizes)
        union_sizes = np.maximum(np.add.outer(sizes, sizes) - overlaps, 1)
        adjacency = (is_candidate | is_candidate.T) & (
            overlaps / union_sizes >= threshold
        )

        linked = np.flatnonzero(adjacency.any(axis=1))
        set_ids = members["set_id"].to_numpy()
        if len(linked):
            yield {
                "set_id": set_ids[linked],
                "leader": set_ids[_find_component_roots(adjacency)[linked]],
                "links": adjacency[linked] @ members["copies"].to_numpy(),
            }


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component. Intended for small graphs."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
