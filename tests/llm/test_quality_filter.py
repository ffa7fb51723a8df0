"""Test sharded Kneser-Ney perplexity against a reference model, and the quality thresholds."""

from collections import Counter, defaultdict
from math import ceil, log10

import pyarrow.parquet as pq
import pytest

from batchwright.llm import kneser_ney
from batchwright.llm.corpus import bounded_sample
from batchwright.llm.kneser_ney import compute_perplexities, train_kneser_ney
from batchwright.llm.quality_filter import classify_quality
from batchwright.llm.queries import quality_by_perplexity
from batchwright.operators.grouping import aggregate
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    table,
    with_conflicting_columns,
    tokenize_words,
)

END = b" "
TRUSTED_TEXTS = [generate_text(seed, seed % 60, vocabulary=3000) for seed in range(300)]
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 1, -1):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
        self.after = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in counts.items():
            self.after[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram) - 1][count] += 1
        self.discounts = {
            length: self.estimate(n) for length, n in counts_of_counts.items()
        }
        self.sums = {
            history: (
                sum(w.values()),
                sum(self.discount(history, c) for c in w.values()),
            )
            for history, w in self.after.items()
        }

    @staticmethod
    def estimate(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        tokens = [END, *tokenize_words(text), END]
        return [
            tuple(tokens[max(0, end - self.order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def discount(self, history, count):
        return self.discounts[len(history)][min(count, 3)]

    def probability(self, history, word):
        lower_order_prob = (
            self.probability(history[1:], word)
            if history
            else 1 / (len(self.after[()]) + 1)
        )
        if history not in self.sums:
            return lower_order_prob
        (total, discount_mass), count = self.sums[history], self.after[history].get(
            word, 0
        )
        return (
            count - self.discount(history, count) + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, text):
        ngrams = self.grams(text)
        return 10 ** -(
            sum(log10(self.probability(g[:-1], g[-1])) for g in ngrams) / len(ngrams)
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_kneser_ney(make_docs_df(spark, TRUSTED_TEXTS))


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceKneserNey(TRUSTED_TEXTS, order=3)
    for history in [*list(reference.after)[:20], (b"never", b"w0")]:
        total = sum(
            reference.probability(history, word)
            for word in [*reference.after[()], b"unseen"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 10**6), (3, 700), (4, 3000)])
def test_perplexities_match_reference(spark, order, shard_tokens):
    training_texts = [*TRUSTED_TEXTS, *EDGE_CASE_TEXTS[:-1]]
    texts = [
        *EDGE_CASE_TEXTS,
        *TRUSTED_TEXTS[:50],
        *(generate_text(-seed, seed, 9000) for seed in range(1, 60)),
    ]
    trained_model = train_kneser_ney(
        make_docs_df(spark, training_texts), order=order, shard_tokens=shard_tokens
    )
    actual = collect_by_id(
        compute_perplexities(make_docs_df(spark, texts), trained_model)
    )
    reference = ReferenceKneserNey(training_texts, order)
    assert [actual[i]["n_tokens"] for i in sorted(actual)] == [
        len(tokenize_words(t)) + 1 for t in texts
    ]
    expected = pytest.approx(list(map(reference.perplexity, texts)), rel=1e-8)
    assert [actual[i]["perplexity"] for i in sorted(actual)] == expected


def test_training_counts_every_document_in_large_corpus(spark):
    text_expr = "concat(id, repeat(concat(' ', repeat('x', 999)), 100)) AS text"
    trained_model = train_kneser_ney(
        spark.range(200).selectExpr("id AS doc_id", text_expr)
    )
    assert trained_model.summary.loads.sum() == 200 * 102
    assert trained_model.fitted.rows.count() == 200


@pytest.mark.parametrize("order", [2, 3, 4])
def test_perplexities_match_reference_with_split_and_unlisted_words(
    spark, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "_LISTED_WORDS", 20)
    training_texts = [
        *TRUSTED_TEXTS,
        *(f"u{n % 7} the v{n} the the end" for n in range(400)),
        *["a b"] * 300,
    ]
    texts = [*training_texts[::9], "", "a the a", "u1 the never b"]
    texts += [generate_text(-seed, seed, 9000) for seed in range(1, 30)]
    trained_model = train_kneser_ney(
        make_docs_df(spark, training_texts), order=order, shard_tokens=200
    )
    assert trained_model.summary.loads.max() < sum(
        tokenize_words(text).count(b"the") for text in training_texts
    )
    actual = collect_by_id(
        compute_perplexities(make_docs_df(spark, texts), trained_model, passes=2)
    )
    expected = list(map(ReferenceKneserNey(training_texts, order).perplexity, texts))
    assert [actual[i]["perplexity"] for i in sorted(actual)] == pytest.approx(
        expected, rel=1e-8
    )


def test_threshold_is_per_language_quantile(spark, model, as_if_large):
    vocab_sizes = {"aa": 100, "bb": 30_000, None: 3000}
    texts = [
        (generate_text(i, 30, size), lang)
        for lang, size in vocab_sizes.items()
        for i in range(41)
    ]
    texts += [("all alike", "tied")] * 5 + [
        (text, "aa") for text in TRUSTED_TEXTS[1:40]
    ]
    docs = with_conflicting_columns(
        table(spark, [(i, *row) for i, row in enumerate(texts)], LABELLED_SCHEMA)
    )
    actual = collect_by_id(classify_quality(docs, model, keep_share=0.7)).values()
    for lang in [*vocab_sizes, "tied"]:
        lang_rows = sorted(
            (row for row in actual if row["lang"] == lang),
            key=lambda r: r["perplexity"],
        )
        held_out = [
            row for row in lang_rows if texts[row["doc_id"]][0] not in TRUSTED_TEXTS
        ]
        quantile = held_out[ceil(0.7 * len(held_out)) - 1]["perplexity"]
        assert all(
            quantile <= row["threshold"] < quantile * 1.0003 for row in lang_rows
        )
        assert all(
            row["keep"] == (row["perplexity"] <= row["threshold"]) for row in lang_rows
        )


def test_handles_empty_tables_and_null_or_duplicate_ids(spark, model):
    assert classify_quality(table(spark, [], LABELLED_SCHEMA), model).count() == 0
    docs = table(
        spark,
        [*[(1, "a b", "x")] * 2, (2, None, "x"), (None, "c", "x")],
        LABELLED_SCHEMA,
    )
    actual = collect_by_id(
        classify_quality(docs, train_kneser_ney(make_docs_df(spark, [])))
    )
    assert {i: (row["n_tokens"], row["keep"]) for i, row in actual.items()} == {
        1: (6, True),
        2: (1, False),
    }


def test_drops_blank_texts_and_keeps_language_with_only_training_texts(spark, model):
    texts = [*((text, "x") for text in EDGE_CASE_TEXTS[:4]), (TRUSTED_TEXTS[9], "y")]
    docs = table(spark, [(i, *row) for i, row in enumerate(texts)], LABELLED_SCHEMA)
    actual = collect_by_id(classify_quality(docs, model))
    assert [actual[i]["keep"] for i in range(5)] == [False, False, False, True, True]
    assert (actual[4]["in_fit"], actual[4]["threshold"]) == (True, None)


def test_bounded_sample_respects_limit_and_does_not_downsample_small_strata(spark):
    rows = [(i, "x" * 99, "large") for i in range(3000)]
    rows += [(-1, "short", "small"), (-2, "", "small"), (-3, "x" * 20_000, "small")]
    sample = bounded_sample(
        table(spark, rows, LABELLED_SCHEMA), 20_000, "lang"
    ).collect()
    assert 180 < sum(row.lang == "large" for row in sample) <= 200
    assert {row.doc_id for row in sample if row.lang == "small"} == {-1, -2}


def test_query_drops_only_low_quality_documents(spark, corpus, documents):
    actual = collect_by_id(quality_by_perplexity(spark, corpus))
    assert len(actual) == len(documents)
    labels = pq.read_table(f"{corpus}/labels.parquet").to_pylist()
    dropped_labels = [
        label["quality"] for label in labels if not actual[label["doc_id"]]["keep"]
    ]
    assert len(dropped_labels) > 20 and not any(dropped_labels)


def test_held_out_keep_rate_is_higher_for_high_quality_documents(spark, test_data):
    docs, labels = (
        spark.read.parquet(f"{test_data}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id")
    trained_model = train_kneser_ney(labelled.filter("quality = 1 AND doc_id % 2 = 0"))
    classified = classify_quality(
        labelled.filter("doc_id % 2 = 1"), trained_model
    ).join(labels, "doc_id")
    keep_rates = dict(
        aggregate(classified, ["quality"], share="avg(int(keep))").collect()
    )
    assert keep_rates[1] > 0.94 and keep_rates[0] < 0.6, keep_rates
