"""Check the sharded trie language model against a dictionary-based n-gram reference model."""

import zlib
from collections import Counter, defaultdict
from math import log10
from pathlib import Path

import pyarrow as pa
import pytest

from batchwright.llm.lm_scoring import score_texts
from batchwright.llm.lm_training import LanguageModel, train_language_model
from batchwright.llm.ngram_trie import STEPS_PER_DECADE, open_trie
from batchwright.llm.queries import language_model_scores
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    table,
    tokenize_words,
)

END = b" "


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][word] += 1
        self.totals = Counter(
            {history: counts.total() for history, counts in self.after.items()}
        )
        count_of_counts = Counter(
            (len(h), n) for h, counts in self.after.items() for n in counts.values()
        )
        rare_counts = (
            (count_of_counts[length, 1], count_of_counts[length, 2])
            for length in range(order)
        )
        self.discounts = [
            n1 / (n1 + 2 * n2) if n1 and n2 else 0.75 for n1, n2 in rare_counts
        ]

    def events(self, text):
        tokens = [END, *tokenize_words(text), END]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i]

    def probability(self, history, word):
        counts = self.after.get(history, Counter())
        if not history:
            return (counts[word] + 1) / (self.totals[()] + len(counts) + 1)
        backoff_prob = self.probability(history[1:], word)
        if not counts:
            return backoff_prob
        discount = self.discounts[len(history)]
        return (
            max(counts[word] - discount, 0) + discount * len(counts) * backoff_prob
        ) / self.totals[history]

    def expected(self, text):
        ngrams = list(self.events(text))
        unigram_score = sum(log10(self.probability((), word)) for _, word in ngrams)
        score = sum(log10(self.probability(*ngram)) for ngram in ngrams)
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(word in self.after.get((), ()) for _, word in ngrams),
            "base_score": pytest.approx(unigram_score, rel=1e-9),
            "score": pytest.approx(score, abs=len(ngrams) * 0.501 / STEPS_PER_DECADE),
        }


def assert_scores(actual, texts, reference):
    assert actual == {
        i: {"doc_id": i} | reference.expected(text) for i, text in enumerate(texts)
    }


SHORT_TEXTS = [generate_text(seed, seed % 9, vocabulary=12) for seed in range(600)]


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(SHORT_TEXTS, order=3)
    words = [*reference.after[()], b"unseen"]
    for history in [*list(reference.after)[:50], (b"never", b"w0")]:
        assert sum(
            reference.probability(history, word) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3, 5])
def test_scores_match_reference_within_quantization_error(spark, tmp_path, order):
    train_df = make_docs_df(spark, SHORT_TEXTS[:500])
    model = train_language_model(train_df, str(tmp_path), order=order, shard_tokens=400)
    assert model.layout.shards > 5 and model.layout.hot > 5
    texts = [*SHORT_TEXTS, "unseen w0 unseen unseen w1"]
    actual = collect_by_id(score_texts(make_docs_df(spark, texts), model))
    assert_scores(actual, texts, reference := ReferenceModel(SHORT_TEXTS[:500], order))

    num_nodes = 0
    for shard in range(model.layout.shards):
        with open_trie(*model.files_of(shard)) as trie:
            num_nodes += sum(len(trie.edges(level)[0]) for level in range(1, order))
    assert num_nodes == sum(
        len(counts) for history, counts in reference.after.items() if history
    )


def test_edge_case_text_scores_do_not_depend_on_sharding(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:-1]]
    docs, scores = make_docs_df(spark, texts), []
    for shard_tokens in (7000, 10**6):
        train_language_model(
            docs, f"{tmp_path}/{shard_tokens} tokens", shard_tokens=shard_tokens
        )
        actual = collect_by_id(
            score_texts(
                docs, LanguageModel.load(spark, f"{tmp_path}/{shard_tokens} tokens")
            )
        )
        scores.append({doc_id: row["score"] for doc_id, row in actual.items()})
    assert_scores(actual, texts, ReferenceModel(texts, 3))
    assert scores[0] == scores[1]


def test_handles_empty_input_and_edge_case_ids(spark, tmp_path):
    model = train_language_model(make_docs_df(spark, []), str(tmp_path))
    assert score_texts(make_docs_df(spark, []), model).count() == 0
    docs = table(
        spark, [(-1, "a b"), (-1, "a b"), (None, "c")], "doc_id bigint, text string"
    )
    assert list(map(tuple, score_texts(docs, model).collect())) == [
        (-1, 6, 0, 0.0, 0.0)
    ]
    with pytest.raises(FileExistsError):
        train_language_model(docs, str(tmp_path))


def test_shards_are_balanced_under_skew_and_memory_mapped(spark, tmp_path):
    texts = [
        " ".join(f"hot x{i} y{i}" for i in range(n, 3000, 10)) for n in range(10)
    ] * 2
    model = train_language_model(
        make_docs_df(spark, texts), str(tmp_path), shard_tokens=2000
    )
    assert model.loads.max() < 1.3 * model.loads.mean()

    allocated_before = pa.total_allocated_bytes()
    with open_trie(*model.files_of(0)):
        assert pa.total_allocated_bytes() - allocated_before < 1000
    assert Path(model.files_of(0)[0].removeprefix("file:")).stat().st_size > 10_000


def test_query_fits_on_training_split_and_scores_all_documents(
    spark, corpus, documents
):
    held_out = {
        d["doc_id"] for d in documents if zlib.crc32(b"%d" % d["doc_id"]) % 7 == 2
    }
    reference = ReferenceModel(
        [d["text"] for d in documents if d["doc_id"] not in held_out], order=3
    )
    actual = collect_by_id(language_model_scores(spark, corpus))
    assert len(actual) == len(documents)
    for doc in documents:
        expected = {"doc_id": doc["doc_id"], "held_out": doc["doc_id"] in held_out}
        expected |= {"train_tokens": reference.totals[()]} | reference.expected(
            doc["text"]
        )
        assert actual[doc["doc_id"]] == expected
    score, num_tokens = (
        sum(actual[i][column] for i in held_out) for column in ("score", "n_tokens")
    )
    assert 10 ** (-score / num_tokens) < 2100
