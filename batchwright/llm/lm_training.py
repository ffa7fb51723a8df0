"""N-gram language model training over a full corpus, with the shard count scaled to its size.

Smoothing is interpolated absolute discounting, down to add-one unigrams:

    P(w | h) = max(c(hw) - D, 0) / c(h) + backoff(h) * P(w | h without its first word)

where backoff(h) is D times the number of distinct words after h, divided by c(h). Each order's
discount D is n1 / (n1 + 2 n2), where n1 and n2 count its n-grams that occur once and twice. There
is no pruning: every n-gram in the corpus gets a trie node.

N-grams are sharded by their last word, or their last two if that word is a hot key. Backoff weights
are folded into the stored probabilities (Heafield, Koehn and Lavie, "Language Model Rest Costs and
Space-Efficient Storage", 2012), so scoring a token reads one value from one shard.
"""

import io
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from batchwright.llm.arrays import find_run_starts, splitmix64, sum_by_row
from batchwright.llm.corpus import sanitize_text
from batchwright.llm.ngram_trie import Trie, open_trie, write_scores, write_trie
from batchwright.llm.ngrams import (
    BOUNDARY,
    FIRST_WORD,
    Lanes,
    ShardLayout,
    find_most_common_words,
    shuffle_partial_counts,
    repartition_by_shard,
    merge_shard_counts,
    pack,
    pack_runs,
    unpack,
    repartition_with_all_shards,
)
from batchwright.llm.relay import (
    BUNDLES_SCHEMA,
    build_bundles,
    needs_relay,
    relay_bundles,
)
from batchwright.llm.tasks import (
    Batches,
    Columns,
    groups,
    map_batches,
    open_shared,
    iter_chunks,
    releasing_shuffles,
    whole,
)
from batchwright.llm.words import to_byte_buffers, from_byte_buffers
from batchwright.session import shuffle_partitions
from batchwright.sources.folders import Folder
from batchwright.sources.scratch import Scratch

# The most frequent words get short ids and are split across shards if hot. Scores are unaffected.
_LISTED_WORDS = 1 << 18
_MIN_WORD_COUNT = 3
_HOT_WORD_SHARD_FRACTION = 1 / 16

# Capped because every task receives one number per shard. Past the cap, shards grow larger instead.
_MAX_SHARDS = 1 << 20

# Used when an order has too few n-grams to estimate its discount.
_FALLBACK_DISCOUNT = 0.75

# Hash bytes that identify a context. A shard aggregates about as many contexts as it has tokens.
_KEY_BYTES = 6

_METADATA_FILE = "model.npz"
_CONTEXT_TOTALS_SCHEMA = "shard int, sender int, block binary"
_CONTEXT_PARTIALS_SCHEMA = f"{_CONTEXT_TOTALS_SCHEMA}, keys binary"


@dataclass(frozen=True)
class SuffixLayout(ShardLayout):
    """A layout with a distinct id per word. Ids below ``hot`` are too frequent for one shard."""

    hot: int

    def unlisted_ids(self, hashes: np.ndarray) -> np.ndarray:
        return hashes | np.uint64(1 << 63)

    def shard_keys(self, windows: np.ndarray) -> np.ndarray:
        last_word = windows[:, 0]
        return np.where(
            last_word < self.hot, splitmix64(last_word) ^ windows[:, 1], last_word
        )


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: shard location and layout, tokens per shard, and overall vocabulary size."""

    folder: str
    layout: SuffixLayout
    loads: np.ndarray
    distinct: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        path = Folder(spark, folder).path
        with open_shared(f"{path}/{_METADATA_FILE}") as file:
            metadata = np.load(io.BytesIO(file.read()))
        layout_params = {
            name: int(metadata[name]) for name in ("order", "shards", "hot")
        }
        layout = SuffixLayout(listed=metadata["listed"], **layout_params)
        return cls(path, layout, metadata["loads"], int(metadata["distinct"]))

    @property
    def tokens(self) -> int:
        return int(self.loads.sum())

    @property
    def unigram_total(self) -> int:
        """The sum of the add-one counts, plus one for out-of-vocabulary words."""
        return self.tokens + self.distinct + 1

    def files_of(self, shard: int) -> list[str]:
        return [
            f"{self.folder}/{_file_name(part, shard)}" for part in ("trie", "scores")
        ]


def train_language_model(
    docs: DataFrame,
    folder: str,
    text_column: str = "text",
    *,
    order: int = 3,
    shard_tokens: int = 1_000_000,
) -> LanguageModel:
    """Train on all texts in full and write the model to ``folder``, which must not contain one.

    Texts are split on ASCII whitespace, A to Z are lowercased, and each text ends with a boundary
    token. A task needs about 250 bytes times ``shard_tokens``; that setting does not affect scores.
    Null texts are treated as empty, and duplicate rows are all counted. Empty input gives a model
    with an empty vocabulary that assigns every text probability 1. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text(text_column).alias("text"))
    target = Folder(spark, folder)
    if target.has(_METADATA_FILE):
        raise FileExistsError(f"{target.path} holds a model already")
    with releasing_shuffles(spark), Scratch(spark, "ngrams") as scratch:
        num_tokens, top_words, counts = find_most_common_words(
            texts, _LISTED_WORDS, _MIN_WORD_COUNT
        )
        hot = FIRST_WORD + int(
            np.count_nonzero(counts > shard_tokens * _HOT_WORD_SHARD_FRACTION)
        )
        shards = min(max(1, ceil(num_tokens / shard_tokens)), _MAX_SHARDS)
        layout = SuffixLayout(order, shards, top_words, hot)
        is_relayed = needs_relay(spark, shards)

        schema = "shard int, tokens bigint, cold_words bigint, rarities array<bigint>, block binary"
        partial_counts = (
            _relay_counts(texts, layout)
            if is_relayed
            else shuffle_partial_counts(texts, layout)
        )
        shard_counts = scratch.store(
            map_batches(
                partial_counts, _write_tries, schema, layout=layout, folder=target.path
            )
        )
        totals = shard_counts.drop("block").toArrow().sort_by("shard")
        vocab_size = (
            int(totals["cold_words"].to_numpy().sum())
            + hot
            - FIRST_WORD
            + (num_tokens > 0)
        )
        model = LanguageModel(
            target.path, layout, totals["tokens"].to_numpy(), vocab_size
        )
        count_of_counts = np.sum(totals["rarities"].to_numpy()).reshape(-1, 2)
        discounts = [
            n1 / (n1 + 2 * n2) if n1 and n2 else _FALLBACK_DISCOUNT
            for n1, n2 in count_of_counts
        ]

        # A context's successors span many shards, so its totals are aggregated in a designated one.
        local_counts = shard_counts.selectExpr("shard", "-1 AS sender", "block")
        exchange = _relay_contexts if is_relayed else _exchange_contexts
        context_totals = scratch.store(
            exchange(repartition_by_shard(local_counts, layout), model)
        )
        map_batches(
            repartition_by_shard(local_counts.union(context_totals), layout, "sender"),
            _write_scores,
            "shard int",
            model=model,
            discounts=discounts,
            is_relayed=is_relayed,
        ).count()

    metadata = io.BytesIO()
    np.savez(metadata, loads=model.loads, distinct=vocab_size, **asdict(layout))
    target.create_file(_METADATA_FILE, metadata.getvalue())
    return model


class _Nodes:
    """A shard's trie nodes by level, and the hashes of the contexts it needs global totals for.

    These are each node's context, and each node that is itself a context. A node seen only once
    needs no request because it has exactly one successor, unless it ends its text.
    """

    def __init__(self, trie: Trie, counts: np.ndarray, layout: SuffixLayout):
        self.parents, words = zip(*map(trie.edges, range(1, layout.order)), strict=True)
        self.counts = np.split(
            counts, np.cumsum([len(trie.words), *map(len, words[:-1])])
        )
        hashes = splitmix64(trie.words)
        ends_text = trie.words == BOUNDARY
        self.asks = [(self.counts[0] > 1) | (trie.words < layout.hot)]
        requested = [hashes[self.asks[0]]]
        contexts = [splitmix64(words[0])]
        for level in range(1, layout.order - 1):
            parent = self.parents[level - 1]
            hashes = splitmix64(hashes[parent] ^ words[level - 1])
            ends_text = ends_text[parent]
            self.asks.append((self.counts[level] > 1) | ends_text)
            requested.append(hashes[self.asks[level]])
            contexts.append(
                splitmix64(contexts[-1][self.parents[level]] ^ words[level])
            )
        key_indices, self.keys = pd.factorize(np.concatenate(contexts + requested))
        segments = np.split(
            key_indices, np.cumsum(list(map(len, contexts + requested)))[:-1]
        )
        self.contexts = segments[: len(contexts)]
        self.asked = segments[len(contexts) :]
        reducers = (self.keys >> 32) * np.uint64(layout.shards) >> 32
        self.summers = reducers.astype(np.min_scalar_type(layout.shards))
        self.sending_order = np.argsort(self.summers, kind="stable")

    @classmethod
    def of(cls, model: LanguageModel, shard: int, block: pa.BinaryArray) -> "_Nodes":
        with open_trie(model.files_of(shard)[0]) as trie:
            return cls(trie, unpack(block, 1).ravel().view(np.int64), model.layout)

    def shares(self) -> list[np.ndarray]:
        """Return this shard's partial count and successor count per context, in sending order."""
        contexts = np.concatenate(self.contexts)
        counts = np.concatenate(self.counts[1:])
        partials = (
            np.bincount(contexts, weights, len(self.keys)) for weights in (counts, None)
        )
        return [partial[self.sending_order] for partial in partials]

    def folded_scores(
        self, context_totals: np.ndarray, discounts: list[float], unigram_total: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Compute word counts and per-level scores from the globally aggregated ``shares``.

        A score is the n-gram's log probability, plus the backoffs of the contexts it ends, minus
        the backoffs already charged to the previous token for the contexts it extends.
        """
        totals, successors = np.empty((2, len(self.keys)))
        totals[self.sending_order], successors[self.sending_order] = context_totals.T

        def compute_backoffs(level: int) -> np.ndarray | float:
            if level == len(self.asks):
                return 1.0
            counts = self.counts[level].astype(np.float64)
            fanout = np.ones(len(self.asks[level]))
            counts[self.asks[level]] = totals[self.asked[level]]
            fanout[self.asks[level]] = successors[self.asked[level]]
            return np.where(
                counts > 0, discounts[level] * fanout / np.maximum(counts, 1), 1
            )

        word_counts = self.counts[0].copy()
        word_counts[self.asks[0]] = totals[self.asked[0]]
        probability = (word_counts + 1) / unigram_total
        folded_backoff = compute_backoffs(0)
        scores = [np.log10(probability * folded_backoff)]
        for level, (parent, context) in enumerate(
            zip(self.parents, self.contexts, strict=True), 1
        ):
            total = totals[context]
            discount = discounts[level - 1]
            backoff = discount * successors[context] / total
            probability = (
                self.counts[level] - discount
            ) / total + backoff * probability[parent]
            folded_backoff = folded_backoff[parent] / backoff * compute_backoffs(level)
            scores.append(np.log10(probability * folded_backoff))
        return word_counts, scores


def _file_name(part: str, shard: int) -> str:
    return f"{part}-{shard:07d}.arrow"


def _write_tries(
    batches: Batches, layout: SuffixLayout, folder: str
) -> Iterator[Columns]:
    # Every shard needs the hot words: an unseen bigram ending in one can be routed to any shard.
    hot_words = np.arange(BOUNDARY, layout.hot, dtype=np.uint64)
    for shard, windows, counts in merge_shard_counts(batches, layout.order):
        unigrams, *higher_orders = write_trie(
            folder, _file_name("trie", shard), windows, counts, hot_words
        )
        yield {
            "shard": [shard],
            "tokens": [unigrams.sum()],
            "cold_words": [np.count_nonzero(unigrams[layout.hot :])],
            "rarities": [
                [
                    np.count_nonzero(level == n)
                    for level in higher_orders
                    for n in (1, 2)
                ]
            ],
            "block": [pack(np.concatenate([unigrams, *higher_orders]))],
        }


def _exchange_contexts(own: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one ``_CONTEXT_TOTALS_SCHEMA`` row per pair of shards that exchange context counts."""
    partials = map_batches(own, _report_contexts, _CONTEXT_PARTIALS_SCHEMA, model=model)
    return map_batches(
        repartition_by_shard(partials, model.layout, "sender"),
        _sum_contexts,
        _CONTEXT_TOTALS_SCHEMA,
    )


def _report_contexts(batches: Batches, model: LanguageModel) -> Iterator[Columns]:
    for shard, rows in groups(batches, "shard"):
        nodes = _Nodes.of(model, shard, whole(rows)["block"])
        reducers = nodes.summers[nodes.sending_order]
        keys = nodes.keys[nodes.sending_order]
        starts = find_run_starts(reducers)
        short_keys = keys[:, None].view(np.uint8)[:, :_KEY_BYTES]
        offsets = _KEY_BYTES * np.append(starts, len(keys))
        yield {
            "shard": reducers[starts],
            "sender": [shard] * len(starts),
            "block": pack_runs(starts, *nodes.shares()),
            "keys": from_byte_buffers(short_keys.ravel(), offsets, pa.binary()),
        }


def _sum_contexts(batches: Batches) -> Iterator[Columns]:
    """Sum partial counts by context and return the totals to each sender in request order."""
    for shard, rows in groups(batches, "shard"):
        requests = whole(rows)
        short_keys, offsets = to_byte_buffers(requests["keys"])
        keys = np.pad(short_keys.reshape(-1, _KEY_BYTES), [(0, 0), (0, 8 - _KEY_BYTES)])
        context, _ = pd.factorize(keys.view(np.uint64).ravel())
        partials = unpack(requests["block"], 2).T
        totals = (
            np.bincount(context, partial.astype(np.float64))[context]
            for partial in partials
        )
        yield {
            "shard": requests["sender"],
            "sender": [shard] * len(requests),
            "block": pack_runs(offsets[:-1] // _KEY_BYTES, *totals),
        }


def _build_uniform_lanes(spark: SparkSession, layout: ShardLayout) -> Lanes:
    return Lanes.of(np.ones(layout.shards), shuffle_partitions(spark))


def _relay_counts(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Shuffle counts like ``shuffle_partial_counts``, via a relay for very high shard counts."""
    lanes = _build_uniform_lanes(texts.sparkSession, layout)
    bundles = map_batches(
        texts, _bundle_counts, BUNDLES_SCHEMA, layout=layout, lanes=lanes
    )
    blocks = relay_bundles(bundles, lanes, width=layout.order + 2)
    return repartition_with_all_shards(blocks.toDF("shard", "counts"), layout)


def _bundle_counts(
    batches: Batches, layout: ShardLayout, lanes: Lanes
) -> Iterator[Columns]:
    for batch in iter_chunks(batches, "text"):
        windows, _ = layout.windows(batch["text"])
        windows, counts = sum_by_row(windows, np.ones(len(windows), np.uint64))
        shards = layout.shard_of(windows)
        yield build_bundles(lanes, shards, shards, windows, counts)


def _relay_contexts(own: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``_CONTEXT_TOTALS_SCHEMA`` rows via a relay, avoiding one row per pair of shards.

    A block mixes many senders, so each context carries its sender and its sending-order position.
    """
    lanes = _build_uniform_lanes(own.sparkSession, model.layout)
    partials = map_batches(
        own, _bundle_contexts, BUNDLES_SCHEMA, model=model, lanes=lanes
    )
    requests = repartition_by_shard(
        relay_bundles(partials, lanes, width=6), model.layout
    )
    totals = map_batches(requests, _bundle_sums, BUNDLES_SCHEMA, lanes=lanes)
    return relay_bundles(totals, lanes, width=4).selectExpr(
        "shard", "0 AS sender", "block"
    )


def _bundle_contexts(
    batches: Batches, model: LanguageModel, lanes: Lanes
) -> Iterator[Columns]:
    for shard, rows in groups(batches, "shard"):
        nodes = _Nodes.of(model, shard, whole(rows)["block"])
        reducers = nodes.summers[nodes.sending_order]
        keys = nodes.keys[nodes.sending_order]
        senders = np.full(len(keys), shard)
        positions = np.arange(len(keys))
        yield build_bundles(
            lanes, reducers, reducers, keys, senders, positions, *nodes.shares()
        )


def _bundle_sums(batches: Batches, lanes: Lanes) -> Iterator[Columns]:
    for _, rows in groups(batches, "shard"):
        keys, senders, positions, *partials = unpack(whole(rows)["block"], 5).T
        context, _ = pd.factorize(keys)
        totals = (
            np.bincount(context, partial.astype(np.float64))[context]
            for partial in partials
        )
        yield build_bundles(lanes, senders, senders, positions, *totals)


def _restore_sending_order(blocks: pa.BinaryArray, is_relayed: bool) -> np.ndarray:
    if not is_relayed:
        return unpack(blocks, 2)
    indexed_totals = unpack(blocks, 3)
    return indexed_totals[np.argsort(indexed_totals[:, 0]), 1:]


def _write_scores(
    batches: Batches, model: LanguageModel, discounts: list[float], is_relayed: bool
) -> Iterator[Columns]:
    for shard, rows in groups(batches, "shard"):
        blocks = whole(rows)["block"]
        nodes = _Nodes.of(model, shard, blocks[:1])
        context_totals = _restore_sending_order(blocks[1:], is_relayed)
        counts, scores = nodes.folded_scores(
            context_totals, discounts, model.unigram_total
        )
        write_scores(model.folder, _file_name("scores", shard), counts, scores)
        yield {"shard": [shard]}
