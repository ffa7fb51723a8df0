"""Test language identification: held-out accuracy and how each signal resolves ambiguous text."""

import random
import re
from collections import Counter
from math import exp, log

import pytest
from pyspark.sql import functions as F

from batchwright.llm.language import identify_languages, train_text_model
from batchwright.llm.markup import (
    parse_url_parts,
    extract_content_text,
    extract_declared_language,
)
from batchwright.llm.queries import identified_languages
from tests.llm.made_up import collect_by_id, table, with_conflicting_columns

# Two symmetric synthetic languages that share one word.
GERMAN = "aba bab abba " * 5
FRENCH = "cdc dcd cddc " * 5
EITHER = "xyz"
PAGE_SCHEMA = "doc_id bigint, text string, declared string, address string"
EVIDENCE_COLUMNS = {"declared_column": "declared", "address_column": "address"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, (GERMAN + "xyz ") * 500, "de"), (2, (FRENCH + "xyz ") * 500, "FR-ca")]
    rows += [(3, "no label", None), (4, "123", "it"), (5, None, "es")]
    train_df = table(spark, rows, "doc_id int, text string, lang string")
    return train_text_model(with_conflicting_columns(train_df))


def identify_page_languages(spark, model, pages):
    docs = with_conflicting_columns(
        table(spark, [(i, *page) for i, page in enumerate(pages)], PAGE_SCHEMA)
    )
    predictions = collect_by_id(identify_languages(docs, model, **EVIDENCE_COLUMNS))
    return [predictions[i] for i in range(len(pages))]


def test_each_evidence_type_resolves_ambiguous_text(spark, model, as_if_large):
    cases = {
        ("de-AT", None): "de",
        ("fr", None): "fr",
        (None, "http://new.example.de/"): "de",
        (None, "http://new.example.fr/"): "fr",
        (None, "https://known.one.org/page"): "de",
        (None, "https://user@KNOWN.two.org:8080/page"): "fr",
        (None, "https://new.one.org"): "de",
        (None, "https://new.two.org"): "fr",
        (None, "https://french.one.org"): "fr",
    }
    host_pages = [(GERMAN, None, "known.one.org")] * 60 + [
        (FRENCH, None, "known.two.org")
    ] * 40
    host_pages += [(FRENCH, None, "french.one.org")] * 20
    predictions = identify_page_languages(
        spark, model, [*((EITHER, *evidence) for evidence in cases), *host_pages]
    )
    assert [row["language"] for row in predictions[: len(cases)]] == list(
        cases.values()
    )
    assert all(row["accepted"] for row in predictions)


def test_posterior_follows_bayes_rule(spark, model):
    pages = [(EITHER * 1 + " xyz" * 9, "fr", "a.org"), *[(GERMAN, None, "a.org")] * 30]
    de_weight, fr_weight = 30 + 5 / 3, 20 * 5 / 3
    prediction = identify_page_languages(spark, model, pages)[0]
    assert (prediction["language"], prediction["accepted"]) == ("fr", False)
    assert prediction["confidence"] == pytest.approx(
        fr_weight / (de_weight + fr_weight)
    )


def compute_reference_likelihoods(text):
    """Return the log-likelihoods of und, de and fr.

    Feature hashing is skipped because the trigrams in this small vocabulary do not collide.
    """

    def count_trigrams(words):
        return Counter(re.findall("(?=(.[a-z].))", f" {words} "))

    profiles = [count_trigrams((sample + "xyz ") * 500) for sample in (GERMAN, FRENCH)]
    num_features = 2**16
    total = profiles[0].total() + num_features / 10
    trigrams = count_trigrams(text)
    scores = [
        sum(n * log((profile[g] + 0.1) / total) for g, n in trigrams.items())
        for profile in profiles
    ]
    counts = profiles[0].values()
    mean_log_prob = sum(n * log((n - 0.9) / (total - 1)) for n in counts) / sum(counts)
    return [
        score / 3
        for score in (
            trigrams.total() * (0.4 * mean_log_prob - 0.6 * log(num_features)),
            *scores,
        )
    ]


def test_posteriors_match_reference_model(spark, model):
    rng, codes = random.Random(0), ["und", "de", "fr"]
    hosts = [
        f"{h}.{d}.{s}"
        for h in "ab"
        for d in ("one", "two")
        for s in ("de", "fr", "org")
    ]
    texts = ["xyz", "xyz xyz", "aba", "cdc xyz", "aba cddc", "qqq", GERMAN, FRENCH]
    pages = [
        tuple(map(rng.choice, (texts, [None, *codes[1:]], hosts))) for _ in range(90)
    ]
    page_scores = [
        [
            score + log(20) * (c == declared)
            for c, score in zip(codes, compute_reference_likelihoods(text))
        ]
        for text, declared, _ in pages
    ]
    votes = [
        (host.split("."), scores.index(max(scores)))
        for (*_, host), scores in zip(pages, page_scores)
    ]
    for page_idx, row in enumerate(identify_page_languages(spark, model, pages)):
        host_parts, vote_counts = votes[page_idx][0], Counter()
        for other_parts, vote in votes[:page_idx] + votes[page_idx + 1 :]:
            vote_counts[
                sum(other_parts[-n:] == host_parts[-n:] for n in (1, 2, 3)), vote
            ] += (vote > 0)
        prior = [
            (vote_counts[0, i] + 1) * 10 ** (c == host_parts[-1])
            for i, c in enumerate(codes)
        ]
        for level in (1, 2, 3):
            prior = [
                vote_counts[level, i] + 5 * weight / sum(prior)
                for i, weight in enumerate(prior)
            ]
        joint = [
            exp(score) * weight for score, weight in zip(page_scores[page_idx], prior)
        ]
        assert row["confidence"] == pytest.approx(max(joint) / sum(joint), rel=1e-5)
        assert joint[codes.index(row["language"])] == pytest.approx(
            max(joint), rel=1e-5
        )


def test_unambiguous_text_overrides_priors_and_unidentifiable_text_is_rejected(
    spark, model
):
    pages = [(FRENCH * 20_000, "de", "a.de"), *[(GERMAN, "de", "a.de")] * 50]
    edge_case_pages = [
        (text, "de", "a.de")
        for text in (None, "", " 12 + 3! ", "совсем другой язык " * 9)
    ]
    predictions = identify_page_languages(spark, model, [*edge_case_pages, *pages])
    assert [(row["language"], row["accepted"]) for row in predictions[:5]] == [
        *[("und", False)] * 4,
        ("fr", True),
    ]


def test_tie_returns_first_language_and_is_rejected(spark, model):
    docs = table(
        spark, [(None, EITHER, "zz", ""), (None, EITHER, "zz", "")], PAGE_SCHEMA
    )
    for result_df in (
        identify_languages(docs, model),
        identify_languages(docs, model, **EVIDENCE_COLUMNS),
    ):
        assert [(row.language, row.accepted) for row in result_df.collect()] == [
            ("de", False)
        ] * 2


def test_handles_empty_input(spark, model):
    assert identify_page_languages(spark, model, []) == []
    untrained_model = train_text_model(
        table(spark, [], PAGE_SCHEMA), label_column="declared"
    )
    assert (
        identify_page_languages(spark, untrained_model, [(GERMAN, "de", "a.de")])[0][
            "language"
        ]
        == "und"
    )


def test_extracts_content_and_declared_language_from_html(spark):
    pages = {
        "<HTML class=a LANG='de-CH'><p>eins&nbsp;<b>zwei</p>": ("de", ["eins", "zwei"]),
        '<meta content="fr" http-equiv="Content-Language">un<!-- <p>no</p> -->': (
            "fr",
            ["un"],
        ),
        '<nav>no</nav>one<script>a="</p>"</script>two<style>no': (None, ["one", "two"]),
        "<" * 100_000 + ">": (None, ["<" * 99_999]),
    }
    pages_df = table(spark, zip(pages), "html string")
    result_df = pages_df.select(
        extract_declared_language(pages_df.html), extract_content_text(pages_df.html)
    )
    assert [(code, text.split()) for code, text in result_df.collect()] == list(
        pages.values()
    )


def test_parses_urls_into_host_domain_and_suffix(spark):
    urls = {
        "HTTPS://a.b.Example.co.uk./x?y=z.fr": (
            "a.b.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "http://me:pw@www.example.com:80#top": (
            "www.example.com",
            "example.com",
            "com",
        ),
        "books": ("books", "books", ""),
        None: ("", "", ""),
    }
    result_df = table(spark, zip(urls), "a string").select(*parse_url_parts(F.col("a")))
    assert list(map(tuple, result_df.collect())) == list(urls.values())


def test_held_out_accuracy_using_text_only(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    trained_model = train_text_model(
        docs.filter("doc_id % 2 = 0"), max_bytes_per_language=50_000
    )
    result_df = identify_languages(docs.filter("doc_id % 2 = 1"), trained_model).join(
        docs, "doc_id"
    )
    assert result_df.filter("accepted AND language = lang").count() >= 0.99 * 500


def test_held_out_language_is_rejected_and_noisy_labels_are_ignored(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    label_expr = "'q' || chr(97 + doc_id % 20) || chr(97 + doc_id DIV 20) AS lang"
    noisy_df = docs.filter("doc_id < 300").selectExpr(
        "doc_id", "left(text, 999) AS text", label_expr
    )
    trained_model = train_text_model(
        docs.filter("lang != 'de'").select(noisy_df.columns).union(noisy_df)
    )
    assert trained_model.languages == ("und", "en", "es", "fr")
    result_df = identify_languages(docs, trained_model, declared_column="lang").join(
        docs, "doc_id"
    )
    und_rates = dict(
        result_df.groupBy("lang").agg(F.expr("avg(int(language = 'und'))")).collect()
    )
    assert und_rates.pop("de") > 0.97 and max(und_rates.values()) < 0.01


def test_query_covers_all_pages_and_documents(spark, corpus, documents):
    predictions = identified_languages(spark, corpus).collect()
    pages = spark.read.parquet(f"{corpus}/pages.parquet").collect()
    labels = {(doc["doc_id"], None): doc["lang"] for doc in documents}
    labels |= {(None, page.page_id): page.html.split('lang="')[1][:2] for page in pages}
    correct = [
        row for row in predictions if row.accepted and labels[row[:2]] == row.language
    ]
    assert len(predictions) == len(labels) and len(correct) >= 0.995 * len(predictions)
