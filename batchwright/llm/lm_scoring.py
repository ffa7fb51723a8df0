"""Text scoring with a sharded n-gram model that may be far too large for a single executor.

The model is never shuffled. One shuffle routes each token's window to a task that memory-maps the
matching shard, and a second, smaller shuffle aggregates the partial sums per document. When the
shard count is very high, windows are routed through an intermediate relay stage.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from batchwright.llm.corpus import select_id_and_text
from batchwright.llm.lm_training import LanguageModel
from batchwright.llm.ngram_trie import STEPS_PER_DECADE, open_trie
from batchwright.llm.ngrams import (
    LOOKUPS_SCHEMA,
    PARTIAL_SUMS_SCHEMA,
    Lanes,
    ShardLayout,
    Sums,
    route_lookups,
    route_partial_sums,
    unpack_lookups,
    aggregate_partial_sums,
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
    repartition_by_task,
    groups,
    map_batches,
    iter_chunks,
    releasing_shuffles,
)
from batchwright.session import shuffle_partitions
from batchwright.sources.scratch import Scratch


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    passes: int = 2,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` and two full-text log10 probabilities per ``doc_id``.

    ``base_score`` is the exact add-one unigram score. ``score`` is the n-gram model score, accurate
    to half a quantization step (0.002) per token. Token windows take more space than the texts, so
    documents are split into ``passes`` hash buckets, with one bucket's windows on disk at a time.

    A null or empty text is scored as just the end-of-text token. Rows with the same id are summed,
    and rows with a null id are dropped. Empty input gives empty output. Other columns are ignored.
    """
    texts = select_id_and_text(docs, id_column, text_column).filter(
        "doc_id IS NOT NULL"
    )
    buckets = (
        texts.filter(f"pmod(hash(doc_id), {passes}) = {bucket}")
        for bucket in range(passes)
    )
    results = Scratch(docs.sparkSession, "scores")
    with releasing_shuffles(docs.sparkSession):
        return reduce(
            DataFrame.union,
            (results.store(_compute_scores(bucket, model)) for bucket in buckets),
        )


def _compute_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    lanes = Lanes.of(model.loads, shuffle_partitions(texts.sparkSession))
    by_shard = repartition_by_task(
        _build_lookups(texts, model.layout, lanes), "task", lanes.tasks, ["shard"]
    )
    partial_sums = map_batches(
        by_shard, _answer, PARTIAL_SUMS_SCHEMA, model=model, tasks=lanes.tasks
    )
    return aggregate_partial_sums(
        partial_sums, lanes.tasks, ["tokens", "known", "base_score", "steps"]
    ).selectExpr(
        "doc_id",
        "bigint(tokens) AS n_tokens",
        "bigint(known) AS n_known",
        "base_score",
        f"steps / {STEPS_PER_DECADE} AS score",
    )


def _build_lookups(texts: DataFrame, layout: ShardLayout, lanes: Lanes) -> DataFrame:
    if not needs_relay(texts.sparkSession, layout.shards):
        return map_batches(texts, _ask, LOOKUPS_SCHEMA, layout=layout, lanes=lanes)

    def route_records(records: np.ndarray) -> Columns:
        return route_lookups(records[:, 1:], records[:, 0], layout, lanes)

    bundles = map_batches(
        texts, _ask_by_relay, BUNDLES_SCHEMA, layout=layout, lanes=lanes
    )
    return relay_bundles(
        bundles, lanes, 1 + layout.order, route_records, LOOKUPS_SCHEMA
    )


def _ask(batches: Batches, layout: ShardLayout, lanes: Lanes) -> Iterator[Columns]:
    for windows, doc_ids in _iter_windows(batches, layout):
        yield route_lookups(windows, doc_ids, layout, lanes)


def _ask_by_relay(
    batches: Batches, layout: ShardLayout, lanes: Lanes
) -> Iterator[Columns]:
    for windows, doc_ids in _iter_windows(batches, layout):
        yield build_bundles(lanes, layout.shard_of(windows), doc_ids, windows)


def _iter_windows(
    batches: Batches, layout: ShardLayout
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in iter_chunks(batches, "text"):
        windows, token_counts = layout.windows(batch["text"])
        yield windows, np.repeat(batch["doc_id"].to_numpy(), token_counts)


def _answer(batches: Batches, model: LanguageModel, tasks: int) -> Iterator[Columns]:
    return route_partial_sums(_probe_tries(batches, model), tasks)


def _probe_tries(batches: Batches, model: LanguageModel) -> Iterator[Sums]:
    for shard, rows in groups(batches, "shard"):
        with open_trie(*model.files_of(shard)) as trie:
            for lookups in unpack_lookups(rows, model.layout.order):
                counts, steps = trie.look_up(lookups.windows)
                base_scores = np.log10((counts + 1) / model.unigram_total)
                yield lookups.summed(
                    np.ones_like(counts), np.sign(counts), base_scores, steps
                )
