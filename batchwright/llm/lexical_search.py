"""BM25 ranking of all documents for each query item, computed as dense matrix products.

Items are processed in blocks of bounded size. For each block, a first pass reduces the texts to
short lists of the block's terms, Spark aggregates corpus statistics from those lists, and a second
pass multiplies tiles of item weights by tiles of document impacts. Documents are never shuffled;
only term counts and each task's top-k rows are.

All scores are integers, which doubles represent exactly below 2^53. Tiles are sized so that no
partial sum reaches that limit, making the fast floating-point product exact in any summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from batchwright.llm.arrays import concat_ranges
from batchwright.llm.corpus import select_id_and_text
from batchwright.llm.tasks import Batches, Columns, map_batches, iter_chunks
from batchwright.llm.top_k import TopKCandidates, iter_query_blocks, merge_top_k
from batchwright.llm.words import to_byte_buffers, from_byte_buffers
from batchwright.operators.grouping import aggregate
from batchwright.operators.partitions import coalesce_for_sketching
from batchwright.sources.scratch import Scratch

# A term's impact on a document is a fixed-point value in millionths, at most 1.0.
MAX_IMPACT = 1_000_000

TILE_ITEMS = 64
TILE_TERMS = 2048
TILE_DOCUMENTS = 512

# Weights are multiplied in digits of this many bits, so that a tile's sums stay below 2^53.
DIGIT_BITS = 53 - (TILE_TERMS * MAX_IMPACT).bit_length()

# Translation table: keep digits and non-ASCII bytes, lowercase letters, map the rest to spaces.
_TERM_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_ITEM_BYTES = "octet_length(text) + 64"


@dataclass(frozen=True)
class ItemTile:
    """A sparse weight matrix for a group of items, restricted to the terms they contain.

    Entry e gives item ``items[e]`` the weight ``weights[e]`` for term ``terms[columns[e]]``.
    """

    ids: np.ndarray
    terms: np.ndarray
    items: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def dense(self, start: int, width: int) -> np.ndarray:
        """Return the dense item-by-term weight matrix for ``width`` terms from ``start``."""
        in_range = (self.columns >= start) & (self.columns < start + width)
        matrix = np.zeros((len(self.ids), width), np.int64)
        matrix[self.items[in_range], self.columns[in_range] - start] = self.weights[
            in_range
        ]
        return matrix


class DocumentTile:
    """Term impacts for a group of documents, sorted by term."""

    def __init__(self, postings: pa.RecordBatch):
        self.ids = postings["doc_id"].to_numpy()
        terms, counts = (
            postings[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        documents = np.repeat(
            np.arange(len(postings)), postings["terms"].value_lengths()
        )
        scaled_tf = 1000 * counts.astype(np.int64)
        damping = postings["damping"].to_numpy()[documents]
        impacts = MAX_IMPACT * scaled_tf // (scaled_tf + damping)
        order = np.argsort(terms)
        self._terms = terms[order]
        self._documents = documents[order]
        self._impacts = impacts[order]

    def dense(self, terms: np.ndarray) -> np.ndarray:
        """Return the dense term-by-document impact matrix for ``terms``."""
        starts = np.searchsorted(self._terms, terms)
        lengths = np.searchsorted(self._terms, terms, "right") - starts
        rows = np.repeat(np.arange(len(terms)), lengths)
        entries = concat_ranges(starts, lengths)
        matrix = np.zeros((len(terms), len(self.ids)))
        matrix[rows, self._documents[entries]] = self._impacts[entries]
        return matrix


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int,
    item_column: str = "item_id",
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    k1_tenths: int = 8,
    b_percent: int = 75,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the top ``k`` documents per item: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Let N
    be the number of documents with any term, and L their total term count. A term with document
    frequency df has weight floor(1000 ln((2N + 2) / (2 df + 1))). With term frequency tf in a
    document of n terms, its impact is

        10^9 tf div (1000 tf + k1_tenths (100 - b_percent + b_percent n N div L))

    The score sums weight times impact over the item's terms, including repeats. Only positive
    scores are ranked, and ties go to the smaller id. The corpus is scanned once per ``block_bytes``
    of items, which also bounds the data sent to each task and does not affect the results.

    Null or empty texts have no terms, and long texts are not truncated. Rows with a null id are
    dropped. Duplicate documents are counted and ranked separately. Duplicate items count once, and
    different texts with the same item id are merged into one item. The result is empty if either
    input is empty. Other columns are ignored.
    """
    if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k must be positive, k1_tenths at least 0 and b_percent from 0 to 100"
        )
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column).filter(
        "doc_id IS NOT NULL"
    )
    queries = select_id_and_text(items, item_column, text_column).toDF(
        "item_id", "text"
    )
    results = Scratch(spark, "ranking")
    rankings = (
        _rank_block(block, texts, k, k1_tenths, b_percent, results)
        for block in iter_query_blocks(
            queries.filter("item_id IS NOT NULL"), _ITEM_BYTES, block_bytes
        )
    )
    return reduce(DataFrame.union, rankings)


def score_tile(items: ItemTile, documents: DocumentTile) -> np.ndarray:
    """Compute the exact item-by-document score matrix."""
    scores = np.zeros((len(items.ids), len(documents.ids)), np.int64)
    for start in range(0, len(items.terms), TILE_TERMS):
        impacts = documents.dense(items.terms[start : start + TILE_TERMS])
        weights = items.dense(start, len(impacts))
        for shift in range(0, int(weights.max()).bit_length(), DIGIT_BITS):
            digits = (weights >> shift) & ((1 << DIGIT_BITS) - 1)
            scores += (digits.astype(np.float64) @ impacts).astype(np.int64) << shift
    return scores


def _rank_block(
    block: pa.Table,
    texts: DataFrame,
    k: int,
    k1_tenths: int,
    b_percent: int,
    results: Scratch,
) -> DataFrame:
    tokens, rows = _split_terms(block["text"].combine_chunks())
    encoded = tokens.dictionary_encode()
    item_ids, row_to_item = np.unique(block["item_id"].to_numpy(), return_inverse=True)
    items, terms, query_tf = _count_pairs(row_to_item[rows], encoded.indices.to_numpy())

    with Scratch(texts.sparkSession, "postings") as scratch:
        schema = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
        term_counts = map_batches(
            texts, _list_terms, schema, vocabulary=encoded.dictionary
        )
        postings = scratch.store(term_counts.filter("length > 0"))
        num_docs, total_length = postings.selectExpr(
            "count(*)", "coalesce(sum(length), 1)"
        ).first()
        weights = (
            query_tf
            * _compute_term_weights(postings, num_docs, len(encoded.dictionary))[terms]
        )
        if np.bincount(items, weights).max(initial=0) * MAX_IMPACT >= 2**63:
            raise OverflowError(
                "an item has so many terms that its scores may not fit 64 bits"
            )

        relative_length = f"length * {b_percent * num_docs}BD DIV {total_length}"
        damping = f"{k1_tenths} * ({100 - b_percent} + {relative_length}) AS damping"
        candidates = map_batches(
            coalesce_for_sketching(
                postings.selectExpr("doc_id", "terms", "counts", damping)
            ),
            _best_of_task,
            "item_id bigint, doc_id bigint, score bigint",
            tiles=list(_build_item_tiles(item_ids, items, terms, weights)),
            k=k,
        )
        return results.store(merge_top_k(candidates, k))


def _compute_term_weights(
    postings: DataFrame, num_docs: int, vocabulary_size: int
) -> np.ndarray:
    """Return the IDF weight of each term in a block, or 0 if no document contains it."""
    doc_freqs = aggregate(
        postings.selectExpr("explode(terms) AS term"), ["term"], df="count(*)"
    )
    weight_expr = f"floor(1000 * ln({2 * num_docs + 2}D / (2 * df + 1))) AS weight"
    idf_table = doc_freqs.selectExpr("term", weight_expr).toArrow()
    weights = np.zeros(vocabulary_size, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _build_item_tiles(
    ids: np.ndarray, items: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> Iterator[ItemTile]:
    """Split entries, already sorted by item, into tiles. Zero-weight terms get no column."""
    items, terms, weights = (column[weights > 0] for column in (items, terms, weights))
    for start in range(0, len(ids), TILE_ITEMS):
        entries = slice(*np.searchsorted(items, [start, start + TILE_ITEMS]))
        vocabulary, columns = np.unique(terms[entries], return_inverse=True)
        tile_ids = ids[start : start + TILE_ITEMS]
        yield ItemTile(
            tile_ids, vocabulary, items[entries] - start, columns, weights[entries]
        )


def _split_terms(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Tokenize texts, returning the flattened terms and the source row index of each."""
    data, offsets = to_byte_buffers(texts)
    normalized = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
    tokens = pc.ascii_split_whitespace(
        from_byte_buffers(normalized, offsets, pa.string())
    )
    is_term = pc.not_equal(tokens.flatten(), "")
    rows = pc.list_parent_indices(tokens).filter(is_term)
    return tokens.flatten().filter(is_term), rows.to_numpy()


def _count_pairs(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (row, term) pairs and their counts."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | terms, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts


def _list_terms(batches: Batches, vocabulary: pa.StringArray) -> Iterator[Columns]:
    for batch in iter_chunks(batches, "text"):
        tokens, rows = _split_terms(batch["text"])
        term_ids = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy()
        doc_indices, terms, counts = _count_pairs(
            rows[term_ids >= 0], term_ids[term_ids >= 0]
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        yield {
            "doc_id": batch["doc_id"],
            "length": np.bincount(rows, minlength=len(batch)),
            "terms": pa.ListArray.from_arrays(offsets, terms),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }


def _best_of_task(batches: Batches, tiles: list[ItemTile], k: int) -> Iterator[Columns]:
    tile_top_k = [
        (tile, TopKCandidates(np.ones(len(tile.ids), np.int64), k)) for tile in tiles
    ]
    for batch in batches:
        for start, end in pairwise([*range(0, len(batch), TILE_DOCUMENTS), len(batch)]):
            documents = DocumentTile(batch[start:end])
            for tile, top_k in tile_top_k:
                scores = score_tile(tile, documents)
                # Keep ties with the tile's k-th best score so they can be broken by document id.
                kth = max(end - start - k, 0)
                thresholds = np.maximum(top_k.floors, np.partition(scores, kth)[:, kth])
                item_idx, doc_idx = np.nonzero(scores >= thresholds[:, None])
                top_k.offer(item_idx, documents.ids[doc_idx], scores[item_idx, doc_idx])
    for tile, top_k in tile_top_k:
        yield {
            "item_id": tile.ids[top_k.queries],
            "doc_id": top_k.ids,
            "score": top_k.scores,
        }
