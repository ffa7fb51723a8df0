"""Test that routing rows through relays changes block sizes without affecting results."""

import numpy as np
import pyarrow as pa
import pytest

from batchwright.llm.lm_scoring import score_texts
from batchwright.llm.lm_training import train_language_model
from batchwright.llm.ngrams import Lanes, unpack
from batchwright.llm.relay import DIRECT_SHARDS_KEY, build_bundles, by_first_column
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, make_docs_df, table
from tests.llm.test_lm_scoring import SHORT_TEXTS, ReferenceModel, assert_scores


@pytest.mark.parametrize("shards", [1, 7, 200_000, 1 << 20])
def test_routes_rows_to_target_shards_with_bounded_fan_out(shards):
    shard_ids = np.random.default_rng(0).integers(shards, size=50_000)
    bundles = build_bundles(
        Lanes.of(np.ones(shards), 40), shard_ids, shard_ids, np.arange(len(shard_ids))
    )
    max_fan_out, received = shards**0.5 + 2, []
    assert len(bundles["bundle"]) <= max_fan_out
    for bundle in bundles["bundle"]:
        forwarded = by_first_column(unpack(pa.array([bundle]), 2))
        assert len(forwarded["block"]) <= max_fan_out
        for shard, block in zip(*forwarded.values(), strict=True):
            received += [
                (row, shard)
                for row in unpack(pa.array([block], pa.binary()), 1).ravel()
            ]
    assert sorted(received) == list(enumerate(shard_ids))


def test_hot_shard_does_not_skew_relay_tasks():
    loads = np.full(400, 100)
    rng = np.random.default_rng(0)
    rows_per_task = np.zeros(20)
    loads[77] = loads.sum() / 2
    lanes = Lanes.of(loads, len(rows_per_task))
    for _ in range(300):
        shard_ids = rng.choice(len(loads), 1000, p=loads / loads.sum())
        bundles = build_bundles(lanes, shard_ids, shard_ids)
        np.add.at(
            rows_per_task,
            bundles["task"],
            [len(unpack(pa.array([b]), 1)) for b in bundles["bundle"]],
        )
    assert rows_per_task.max() < 1.5 * rows_per_task.mean()


def test_scores_are_equal_with_and_without_relays(spark, tmp_path, configure):
    texts = [*SHORT_TEXTS, *EDGE_CASE_TEXTS[:-1]]
    scores = []
    training_docs = make_docs_df(spark, texts[100:])
    docs = make_docs_df(spark, texts)
    for max_direct_shards in (1000, 0):
        configure(DIRECT_SHARDS_KEY, max_direct_shards)
        model = train_language_model(
            training_docs, f"{tmp_path}/{max_direct_shards}", shard_tokens=60
        )
        actual = collect_by_id(score_texts(docs, model, passes=1))
        scores.append({doc_id: row["score"] for doc_id, row in actual.items()})
    assert 30 < model.layout.shards < 1000
    assert_scores(actual, texts, ReferenceModel(texts[100:], 3))
    assert scores[0] == scores[1]


def test_relays_handle_empty_tables_and_edge_case_ids(spark, tmp_path, configure):
    configure(DIRECT_SHARDS_KEY, 0)
    model = train_language_model(make_docs_df(spark, []), str(tmp_path))
    docs = table(
        spark, [(-1, "a b"), (-1, "a b"), (None, "c")], "doc_id bigint, text string"
    )
    assert list(map(tuple, score_texts(docs, model).collect())) == [
        (-1, 6, 0, 0.0, 0.0)
    ]
