"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) as a sharded table of counts.

N-grams are sharded by their second-to-last word, which is in the context at every order. A word
that is too frequent for one shard is *split* across several, salted by the next word. Statistics
that span shards are aggregated in one exchange of *tallies*: each word's continuation count (its
number of distinct preceding words) and the totals for the contexts of split words. Texts are scored
by joining their n-gram windows to the shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.arrays import hash_rows, find_run_starts, splitmix64, sum_by_row
from batchwright.llm.corpus import select_id_and_text
from batchwright.llm.ngrams import (
    BOUNDARY,
    LOOKUPS_SCHEMA,
    NOTHING,
    PARTIAL_SUMS_SCHEMA,
    Lanes,
    ShardLayout,
    Sums,
    route_lookups,
    route_partial_sums,
    unpack_lookups,
    find_most_common_words,
    shuffle_partial_counts,
    repartition_by_shard,
    merge_shard_counts,
    pack,
    pack_runs,
    aggregate_partial_sums,
    unpack,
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
from batchwright.llm.words import TokenizerFn, scan_words, split_words
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import Sized, store_sized
from batchwright.session import shuffle_partitions
from batchwright.sources.scratch import materialize

# Discounts for counts 0, 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_COUNT_BUCKETS = 5

# Surprisal is summed in fixed-point log10 units, so the result does not depend on summation order.
_LOG10_SCALE = 1 << 30

# The most frequent words get compact ids and can be split. All others are identified by hash.
_LISTED_WORDS = 1 << 18
_SPLITS_PER_SHARD = 2

# Every task receives one number per shard. Beyond this limit, shards grow in size instead.
_MAX_SHARDS = 1 << 20

# A tally is a padded context, latest word first, followed by these statistics: the total count of
# its n-grams, how many have count 1, 2 and 3+, and, for a single word, its continuation count.
_TALLY_WIDTH = 5


@dataclass(frozen=True)
class ContextLayout(ShardLayout):
    """Shard layout with a distinct id per word. ``pieces`` maps a word id to its shard count."""

    pieces: np.ndarray
    splitter: TokenizerFn = split_words

    def unlisted_ids(self, hashes: np.ndarray) -> np.ndarray:
        return hashes | np.uint64(1 << 63)

    def shard_keys(self, windows: np.ndarray) -> np.ndarray:
        word, previous = windows[:, 0], windows[:, 1]
        return self.first_shard(previous) + splitmix64(word) % self._pieces_of(previous)

    def shard_of(self, windows: np.ndarray) -> np.ndarray:
        return (self.shard_keys(windows) % np.uint64(self.shards)).astype(np.int32)

    def windows_in(
        self, only: np.ndarray, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows of the shards selected by the ``only`` mask, and their count per text.

        Shards are computed once per distinct word, and windows of other shards are never built.
        """
        words = self.splitter(texts)
        ids = np.append(self.ids_of(words.distinct), np.uint64(BOUNDARY))
        indices = np.insert(
            words.places, np.cumsum(words.per_text), len(words.distinct)
        )
        previous = np.roll(indices, 1).astype(np.intp)
        keys = self.first_shard(ids).astype(np.int32).take(previous)
        num_splits = self._pieces_of(ids)
        salted = np.flatnonzero((num_splits > 1).take(previous))
        keys[salted] += (
            splitmix64(ids)[indices[salted]] % num_splits[previous[salted]]
        ).astype(np.int32)
        # A key is a first shard plus a salt, so it wraps around the shards at most once.
        selected = np.flatnonzero(np.tile(only, 2).take(keys))
        columns = [
            ids.take(indices.take(selected - lag, mode="wrap"))
            for lag in range(self.order)
        ]
        for lag in range(2, self.order):
            columns[lag][columns[lag - 1] <= BOUNDARY] = NOTHING
        ends = np.searchsorted(selected, np.cumsum(words.per_text + 1))
        return np.column_stack(columns), np.diff(ends, prepend=0)

    def first_shard(self, words: np.ndarray) -> np.ndarray:
        return splitmix64(words) % np.uint64(self.shards)

    def is_split(self, words: np.ndarray) -> np.ndarray:
        return self._pieces_of(words) > 1

    def split_words_in(self, shard: int) -> np.ndarray:
        words = np.flatnonzero(self.pieces > 1).astype(np.uint64)
        salt = (shard + self.shards - self.first_shard(words)) % np.uint64(self.shards)
        return words[salt < self.pieces[words]]

    def _pieces_of(self, words: np.ndarray) -> np.ndarray:
        return self.pieces[np.where(words < len(self.pieces), words, NOTHING)]


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata sent to every task, including the frequent words and each shard's load.

    ``discounts[n - 1]`` holds the n-gram discounts. ``pairs`` is the number of distinct bigrams,
    and ``unseen`` is the unigram probability of an out-of-vocabulary word.
    """

    layout: ContextLayout
    loads: np.ndarray
    discounts: np.ndarray
    pairs: int
    unseen: float


@dataclass(frozen=True)
class KneserNey:
    """A trained model. ``shards`` stores blocks of ``counts`` and of ``tallies`` by ``shard``.

    ``fitted`` holds the ``text_hash`` of each training text.
    """

    summary: ModelSummary
    shards: DataFrame
    fitted: Sized


def train_kneser_ney(
    training_docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    order: int = 3,
    shard_tokens: int = 250_000,
) -> KneserNey:
    """Fit the model on the full text of every training document.

    Words are split on ASCII whitespace, A to Z are lowercased, and each text ends with a boundary
    token. Probabilities do not depend on ``shard_tokens``. Null texts are treated as empty, and
    rows are not deduplicated. Empty input produces a model that gives all texts equal perplexity.
    """
    texts = select_id_and_text(training_docs, id_column, text_column)
    with releasing_shuffles(training_docs.sparkSession):
        layout = _build_layout(texts, order, shard_tokens)
        schema = "shard int, tokens bigint, rarities binary, counts binary"
        counts = materialize(
            map_batches(
                shuffle_partial_counts(texts, layout),
                _count_shards,
                schema,
                order=order,
            )
        )
        partial_tallies = map_batches(
            counts, _report, "shard int, tallies binary", layout=layout
        )
        schema = "shard int, rarities binary, tallies binary"
        tallies = materialize(
            map_batches(
                repartition_by_shard(partial_tallies, layout),
                _add_up,
                schema,
                order=order,
            )
        )
        text_hashes = store_sized(
            texts.selectExpr("xxhash64(text) AS text_hash").distinct()
        )
    shards = counts.unionByName(tallies, allowMissingColumns=True).drop(
        "tokens", "rarities"
    )
    return KneserNey(_build_model_summary(counts, tallies, layout), shards, text_hashes)


def compute_perplexities(
    docs: DataFrame,
    model: KneserNey,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    passes: int = 5,
) -> DataFrame:
    """Return ``n_tokens`` and the exact full-text ``perplexity`` for each ``doc_id``.

    The windows take more space than the texts, so the shards are processed in several ``passes``
    with only one pass's windows on disk at a time. Each shard is replicated across tasks in
    proportion to its share of the training tokens.

    A null or empty text is scored on its end token alone. Rows that share an id are scored
    together, and rows with a null id are dropped. Empty input produces empty output, and other
    columns are ignored.
    """
    texts = select_id_and_text(docs, id_column, text_column).where("doc_id IS NOT NULL")
    pass_ids = np.arange(model.summary.layout.shards) % passes
    with releasing_shuffles(docs.sparkSession):
        parts = [
            materialize(_sum_surprisal(texts, model, pass_ids == pass_id))
            for pass_id in np.unique(pass_ids)
        ]
    return aggregate(
        reduce(DataFrame.union, parts),
        ["doc_id"],
        n_tokens="bigint(sum(tokens))",
        perplexity=f"pow(10, sum(surprise) / {_LOG10_SCALE} / sum(tokens))",
    )


def _build_layout(texts: DataFrame, order: int, shard_tokens: int) -> ContextLayout:
    num_tokens, top_words, counts = find_most_common_words(
        texts, _LISTED_WORDS, splitter=scan_words
    )
    num_shards = min(max(1, ceil(num_tokens / shard_tokens)), _MAX_SHARDS)
    token_shares = np.concatenate([[0, texts.count(), 0], counts]) / max(num_tokens, 1)
    num_splits = np.clip(
        np.ceil(token_shares * num_shards * _SPLITS_PER_SHARD), 1, num_shards
    )
    return ContextLayout(
        order, num_shards, top_words, num_splits.astype(np.uint32), splitter=scan_words
    )


def _sum_surprisal(
    texts: DataFrame, model: KneserNey, shard_mask: np.ndarray
) -> DataFrame:
    """Sum each document's ``tokens`` and ``surprise`` over the shards in ``shard_mask``."""
    spark = texts.sparkSession
    summary = model.summary
    shard_ids = np.flatnonzero(shard_mask)
    lanes = Lanes.of(summary.loads * shard_mask, shuffle_partitions(spark))
    lookups = map_batches(
        texts, _ask, LOOKUPS_SCHEMA, layout=summary.layout, lanes=lanes, only=shard_mask
    )

    edges = lanes.edges.astype(np.int32)
    task_ranges = {
        "shard": shard_ids.astype(np.int32),
        "low": edges[shard_ids],
        "high": edges[shard_ids + 1],
    }
    shards = model.shards.join(
        F.broadcast(spark.createDataFrame(pa.table(task_ranges))), "shard"
    )
    task_rows = shards.selectExpr(
        "* EXCEPT (low, high)", "explode(sequence(low, high)) AS task"
    )
    task_rows = task_rows.unionByName(lookups, allowMissingColumns=True)
    tagged = task_rows.selectExpr("*", "int(windows IS NOT NULL) AS is_lookup")
    partitioned = repartition_by_task(
        tagged, "task", lanes.tasks, ["shard", "is_lookup"]
    )
    partial_sums = map_batches(
        partitioned, _join, PARTIAL_SUMS_SCHEMA, summary=summary, tasks=lanes.tasks
    )
    return aggregate_partial_sums(partial_sums, lanes.tasks, ["tokens", "surprise"])


class _NgramHashTable:
    """Maps rows of word ids to numeric values, as the build side of a hash join."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        # A missing key has index -1, which selects the appended default.
        self._index = pd.Index(hash_rows(keys))
        self._values = np.append(values, default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._index.get_indexer(hash_rows(keys))]


class _ShardModel:
    """Probability tables built from one shard's counts and tallies."""

    def __init__(self, rows: pa.RecordBatch, summary: ModelSummary):
        self._layout = summary.layout
        order = summary.layout.order
        blocks = rows["tallies"].drop_null()
        width = order - 1 + _TALLY_WIDTH
        merged = (
            unpack(blocks, width) if len(blocks) else np.empty((0, width), np.uint64)
        )
        lengths = np.count_nonzero(merged[:, :-_TALLY_WIDTH], axis=1)

        words = merged[lengths == 1]
        discounted_probs = (
            words[:, -1] - summary.discounts[0][np.minimum(words[:, -1], 3)]
        ) / summary.pairs
        self._unigrams = _NgramHashTable(
            words[:, :1], discounted_probs + summary.unseen, summary.unseen
        )
        self._levels = []
        for length, (ngrams, counts) in enumerate(
            _levels(rows["counts"].drop_null(), order), 1
        ):
            is_local, discounts = (
                ~self._layout.is_split(ngrams[:, 1]),
                summary.discounts[length],
            )
            local = _build_context_tallies(ngrams[is_local], counts[is_local], order)
            tallies = np.vstack(
                [local, merged[(lengths == length) & (merged[:, -_TALLY_WIDTH] > 0)]]
            )
            contexts, (totals, *count_of_counts, _) = (
                tallies[:, :length],
                tallies[:, -_TALLY_WIDTH:].T,
            )
            backoff_mass = sum(
                discount * n
                for discount, n in zip(discounts[1:], count_of_counts, strict=True)
            )
            discounted_counts = counts - discounts[np.minimum(counts, 3)]
            discounted_probs = (
                discounted_counts
                / _NgramHashTable(contexts, totals, np.nan)[ngrams[:, 1:]]
            )
            self._levels.append(
                (
                    _NgramHashTable(ngrams, discounted_probs, 0),
                    _NgramHashTable(contexts, backoff_mass / totals, 1),
                )
            )

    def factors(self, windows: np.ndarray) -> np.ndarray:
        """Return one factor per window. The product of a text's factors is its probability.

        Two terms of a token's probability may be unavailable in its shard, so adjacent windows
        supply them. The next window supplies its unigram probability (the first window does so for
        the end token). The previous window supplies the backoff weights of longer contexts that
        end in a split word.
        """
        probabilities = self._unigrams[windows[:, :1]]
        correction = self._unigrams[windows[:, 1:2]] / probabilities
        is_split, follows_split = self._layout.is_split(windows[:, :2]).T
        for length, (discounted_probs, backoffs) in enumerate(self._levels, 2):
            backoff = backoffs[windows[:, 1:length]]
            probabilities = (
                discounted_probs[windows[:, :length]] + backoff * probabilities
            )
            if length > 2:
                correction[follows_split] /= backoff[follows_split]
                correction[is_split] *= backoffs[windows[is_split, : length - 1]]
        return probabilities * correction


def _levels(block: pa.BinaryArray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    records = unpack(block, order + 1)
    return _compute_adjusted_counts(records[:, :-1], records[:, -1].astype(np.int64))


def _compute_adjusted_counts(
    windows: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the n-grams and adjusted counts of each order from 2. Below the highest order, an
    n-gram uses its continuation count unless it starts a text."""
    levels = []
    for length in range(windows.shape[1], 1, -1):
        windows, counts = sum_by_row(windows[:, :length], counts)
        is_complete = windows[:, -1] != NOTHING
        levels.insert(0, (windows[is_complete], counts[is_complete]))
        counts = np.where(is_complete, 1, counts)
    return levels


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return how many of the counts are 1, 2, 3, 4 and 5+."""
    return np.bincount(
        np.minimum(counts, _COUNT_BUCKETS), minlength=_COUNT_BUCKETS + 1
    )[1:]


def _estimate_discounts(rarities: np.ndarray) -> np.ndarray:
    if rarities.all():
        counts = np.arange(1, 4)
        scale = rarities[0] / (rarities[0] + 2 * rarities[1])
        estimates = counts - (counts + 1) * scale * rarities[1:] / rarities[:-1]
        if (estimates > 0).all():
            return np.append(0, estimates)
    return np.array(_FALLBACK_DISCOUNTS)


def _count_shards(batches: Batches, order: int) -> Iterator[Columns]:
    for shard, windows, counts in merge_shard_counts(batches, order):
        levels = _compute_adjusted_counts(windows, counts)
        # Windows compress better when sorted by context.
        by_context = np.lexsort(np.roll(windows, -2, axis=1).T)
        yield {
            "shard": [shard],
            "tokens": [counts.sum()],
            "rarities": [
                pack(np.array([_count_of_counts(adjusted) for _, adjusted in levels]))
            ],
            "counts": [pack(windows[by_context], counts[by_context])],
        }


def _build_tallies(contexts: np.ndarray, stats: np.ndarray, order: int) -> np.ndarray:
    contexts, stats = sum_by_row(contexts, stats)
    padding = np.full(
        (len(contexts), order - 1 - contexts.shape[1]), NOTHING, np.uint64
    )
    return np.hstack([contexts, padding, stats.astype(np.uint64)])


def _build_context_tallies(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> np.ndarray:
    stats = [counts, counts == 1, counts == 2, counts > 2, np.zeros_like(counts)]
    return _build_tallies(ngrams[:, 1:], np.column_stack(stats), order)


def _route_tallies(shards: np.ndarray, tallies: np.ndarray) -> Columns:
    sort_order = np.lexsort(
        (tallies[:, 1], tallies[:, 0], tallies[:, 1] != NOTHING, shards)
    )
    starts = find_run_starts(shards[sort_order])
    return {
        "shard": shards[sort_order[starts]],
        "tallies": pack_runs(starts, tallies[sort_order]),
    }


def _report(batches: Batches, layout: ContextLayout) -> Iterator[Columns]:
    """Yield each shard's partial values for the tallies it needs, with its id as the last column.

    A multi-word context is aggregated in the shard that receives the windows ending in it.
    """
    order = layout.order
    for shard, rows in groups(batches, "shard"):
        levels = _levels(whole(rows)["counts"], order)
        bigrams, _ = levels[0]
        words = np.concatenate(
            [bigrams[:, 0], pd.unique(bigrams[:, 1]), layout.split_words_in(shard)]
        )
        stats = np.zeros((len(words), _TALLY_WIDTH), np.int64)
        stats[: len(bigrams), -1] = 1
        parts = [_build_tallies(words[:, None], stats, order)]
        for ngrams, counts in levels:
            is_split = layout.is_split(ngrams[:, 1])
            parts.append(
                _build_context_tallies(ngrams[is_split], counts[is_split], order)
            )
        tallies = _build_tallies(*np.hsplit(np.vstack(parts), [order - 1]), order)
        is_unigram = ~tallies[:, 1:-_TALLY_WIDTH].any(axis=1)
        target_shards = layout.shard_of(tallies)
        target_shards[is_unigram] = layout.first_shard(tallies[is_unigram, 0])
        yield _route_tallies(
            target_shards, np.insert(tallies, tallies.shape[1], shard, axis=1)
        )


def _add_up(batches: Batches, order: int) -> Iterator[Columns]:
    """Yield merged tallies for their source shards, and unigram count-of-counts as ``rarities``."""
    for shard, rows in groups(batches, "shard"):
        partial_tallies = unpack(whole(rows)["tallies"], order + _TALLY_WIDTH)
        contexts = partial_tallies[:, : order - 1]
        source_shards = partial_tallies[:, -1].astype(np.int32)
        tallies = _build_tallies(contexts, partial_tallies[:, order - 1 : -1], order)
        indices, _ = pd.factorize(hash_rows(contexts))
        is_unigram = ~tallies[:, 1:-_TALLY_WIDTH].any(axis=1)
        is_remote = source_shards != shard
        responses = _route_tallies(
            source_shards[is_remote], tallies[indices[is_remote]]
        )
        yield {**responses, "rarities": [None] * len(responses["shard"])}

        keep_local = ~is_unigram
        keep_local[indices[~is_remote]] = True
        count_of_counts = pack(
            _count_of_counts(tallies[is_unigram, -1].astype(np.int64))[None]
        )
        yield {
            "shard": [shard],
            "rarities": [count_of_counts],
            "tallies": [pack(tallies[keep_local])],
        }


def _build_model_summary(
    counts: DataFrame, tallies: DataFrame, layout: ContextLayout
) -> ModelSummary:
    """Collect the small per-shard statistics and estimate the discounts from them."""
    shard_stats = counts.drop("counts").toArrow().sort_by("shard")
    ngram_stats = unpack(shard_stats["rarities"], _COUNT_BUCKETS).reshape(
        layout.shards, -1, _COUNT_BUCKETS
    )
    blocks = tallies.select("rarities").dropna().toArrow()["rarities"]
    unigram_stats = (
        unpack(blocks, _COUNT_BUCKETS) if len(blocks) else np.zeros((1, _COUNT_BUCKETS))
    )
    count_of_counts = np.vstack([unigram_stats.sum(axis=0), ngram_stats.sum(axis=0)])
    discounts = np.array([_estimate_discounts(row[:-1]) for row in count_of_counts])

    vocab_size, num_bigrams = map(int, count_of_counts[:2].sum(axis=1))
    backoff = (
        count_of_counts[0] @ discounts[0][[1, 2, 3, 3, 3]] / num_bigrams
        if num_bigrams
        else 1
    )
    loads = shard_stats["tokens"].to_numpy().copy()
    return ModelSummary(
        layout, loads, discounts, num_bigrams, backoff / (max(vocab_size, 1) + 1)
    )


def _quantise_surprisal(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) * -_LOG10_SCALE)


def _ask(
    batches: Batches, layout: ContextLayout, lanes: Lanes, only: np.ndarray
) -> Iterator[Columns]:
    for batch in iter_chunks(batches, "text"):
        windows, window_counts = layout.windows_in(only, batch["text"])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), window_counts)
        yield route_lookups(windows, doc_ids, layout, lanes, narrow=True)


def _join(batches: Batches, summary: ModelSummary, tasks: int) -> Iterator[Columns]:
    sums = (
        part
        for _, rows in groups(batches, "shard")
        for part in _join_shard(rows, summary)
    )
    return route_partial_sums(sums, tasks)


def _join_shard(rows: Batches, summary: ModelSummary) -> Iterator[Sums]:
    """Hash-join streamed lookups against a shard's model rows, which must come first."""
    row_groups = groups(rows, "is_lookup")
    model_rows = whole(next(row_groups)[1])
    for _, lookup_rows in row_groups:
        shard_model = _ShardModel(model_rows, summary)
        for lookups in unpack_lookups(lookup_rows, summary.layout.order, narrow=True):
            factors = shard_model.factors(lookups.windows)
            yield lookups.summed(np.ones(len(factors)), _quantise_surprisal(factors))
