"""Language identification by Bayesian fusion of a page's text, declared language and address.

    posterior = likelihood of the text * odds of the declared language * prior of the host

The text likelihood is naive Bayes over byte trigrams. The prior is estimated from the votes of the
other pages with hierarchical smoothing: corpus (weighted by the country of the address suffix),
then suffix, domain and host, each smoothing the next. The likelihood therefore dominates for long
texts, while short texts rely more on the prior.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.functions.sql_text import literal
from batchwright.llm.corpus import bounded_sample, sanitize_text
from batchwright.llm.markup import parse_url_parts, parse_language_code
from batchwright.llm.tasks import Batches, Columns, map_batches, iter_chunks
from batchwright.llm.words import to_byte_buffers
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.sources.scratch import materialize

UNDETERMINED = "und"

# Country-code TLDs mapped to the majority language of their pages.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "uk": "en",
    "us": "en",
}

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_PSEUDO_COUNT = 0.1
_CHUNK_BYTES = 2 << 20

# Each byte occurs in three trigrams, which would otherwise count as independent observations.
_OVERLAP = 3

# Interpolates a language's score floor between its held-out text (0) and random letters (1).
_FLOOR_DEPTH = 0.6

# Keeps lowercase letters and non-ASCII bytes, and maps all other bytes to 0 (a separator).
_LETTERS = np.array(
    [b if chr(b).islower() or b > 127 else 0 for b in range(256)], np.uint32
)


@dataclass(frozen=True)
class TextModel:
    """Trigram log likelihoods for each language except the first, which is undetermined.

    A text whose mean score is below its best language's ``floors`` entry is in an unknown language.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    floors: np.ndarray


def train_text_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    *,
    max_bytes_per_language: int = 2 << 20,
    max_languages: int = 256,
    min_share: float = 0.02,
) -> TextModel:
    """Fit each language on a sample of whole texts of at most ``max_bytes_per_language`` in total.

    Rare labels are treated as noise: rows count as unlabelled if their label has less than
    ``min_share`` of the sampled letters of the largest label, or is not among the
    ``max_languages`` largest. So do rows without a language code or without letters. Rows are not
    deduplicated. Empty input produces a model with no known languages. Other columns are
    ignored.
    """
    labelled = docs.select(
        F.col(id_column).alias("doc_id"),
        sanitize_text(text_column).alias("text"),
        parse_language_code(F.col(label_column)).alias("label"),
    ).filter(f"label != '{UNDETERMINED}'")
    sample = bounded_sample(labelled, max_bytes_per_language, "label").drop("doc_id")
    partial_counts = map_batches(
        sample, _count_features, "label string, feature int, n bigint"
    )
    feature_counts = aggregate(partial_counts, ["label", "feature"], n="sum(n)")
    collect_expr = "collect_list(struct(feature, n))"
    by_label = aggregate(
        feature_counts, ["label"], letters="sum(n)", found=collect_expr
    )
    top_labels = by_label.orderBy(F.desc("letters"), "label").limit(max_languages)
    profiles = top_labels.selectExpr(
        "label", "letters", "found.feature", "found.n"
    ).toArrow()
    letter_counts = profiles["letters"].to_numpy()
    profiles = profiles.filter(
        letter_counts >= min_share * letter_counts.max(initial=0)
    ).sort_by("label")

    counts = np.zeros((len(profiles), _FEATURES))
    for row, features, n in zip(
        counts, profiles["feature"], profiles["n"], strict=True
    ):
        row[features.values.to_numpy()] = n.values.to_numpy()
    totals = counts.sum(axis=1, keepdims=True) + _PSEUDO_COUNT * _FEATURES
    log_likelihoods = np.pad(
        np.log((counts + _PSEUDO_COUNT) / totals), [(0, 0), (0, 1)]
    )
    # Leave-one-out estimate of each language's log likelihood on unseen text.
    held_out = np.log((np.maximum(counts - 1, 0) + _PSEUDO_COUNT) / (totals - 1))
    held_out_mean = (counts * held_out).sum(axis=1) / counts.sum(axis=1)
    floors = (1 - _FLOOR_DEPTH) * held_out_mean - _FLOOR_DEPTH * log(_FEATURES)
    languages = (UNDETERMINED, *profiles["label"].to_pylist())
    return TextModel(
        languages, (log_likelihoods / _OVERLAP).astype(np.float32), floors / _OVERLAP
    )


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    declared_column: str | None = None,
    address_column: str | None = None,
    declared_odds: float = 20.0,
    suffix_odds: float = 10.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
    prior_strength: float = 5.0,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``confidence``, ``accepted`` and ``text_language`` per row.

    The confidence is the posterior, and ``text_language`` is the prediction from the text alone. An
    address is a URL, a bare host or a source name. The odds are the factors by which a declaration
    or a country suffix boosts its language. ``prior_strength`` is the number of pseudo-votes each
    address level inherits from its parent. A row's vote is excluded from its own prior.

    A text that is null, has no letters or matches no known language is "und" and not accepted.
    Null or unknown declarations and addresses add no evidence. Ties go to the first language by
    code. Duplicate rows each vote and are each returned. Long texts are not truncated. Empty input
    produces empty output, and other columns are ignored.
    """

    def col_or_null(column: str | None) -> Column:
        return (F.col(column) if column else F.lit(None)).cast("string")

    metadata = F.struct(
        F.col(id_column).alias("doc_id"),
        parse_language_code(col_or_null(declared_column)).alias("declared"),
        *parse_url_parts(col_or_null(address_column)),
    )
    inputs = docs.select(
        metadata.alias("known"), sanitize_text(text_column).alias("text")
    )
    schema = f"{inputs.select('known').schema.toDDL()}, likelihoods array<double>"
    codes = f"array({', '.join(map(literal, model.languages))})"
    declared_boost = (
        f"IF(code = declared AND likelihood != 0, {log(declared_odds)}D, 0)"
    )
    evidence = materialize(
        map_batches(inputs, _score_texts, schema, model=model)
        .select("known.*", "likelihoods")
        .selectExpr(
            "* EXCEPT (declared, likelihoods)",
            f"{codes}[{_argmax('likelihoods')}] AS text_language",
            f"zip_with(likelihoods, {codes}, (likelihood, code) -> likelihood + {declared_boost}) AS own",
            f"IF(host = '', 0, {_argmax('own')}) AS vote",
        )
    )
    priors = _compute_host_priors(
        evidence, model, suffix_languages, suffix_odds, prior_strength
    )

    other_votes = "transform(host_votes, (n, i) -> n - IF(i = vote AND i > 0, 1, 0))"
    joint_scores = (
        join_dimension(evidence, store_sized(priors), ["host"])
        .selectExpr(
            "*", f"{_smooth_votes(other_votes, 'prior', prior_strength)} AS belief"
        )
        .selectExpr(
            "*", "zip_with(own, belief, (mine, prior) -> mine + ln(prior)) AS joint"
        )
        .selectExpr("*", "array_max(joint) AS peak", "own[0] != 0 AS has_letters")
    )
    posterior = "1 / aggregate(joint, 0D, (total, each) -> total + exp(each - peak))"
    return joint_scores.selectExpr(
        "doc_id",
        f"{codes}[IF(has_letters, {_argmax('joint')}, 0)] AS language",
        f"IF(has_letters, {posterior}, 0) AS confidence",
        f"language != '{UNDETERMINED}' AND confidence >= {min_confidence} AS accepted",
        "text_language",
    )


def _compute_host_priors(
    evidence: DataFrame,
    model: TextModel,
    suffix_languages: Mapping[str, str],
    suffix_odds: float,
    strength: float,
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and a ``prior`` estimated from all other hosts.

    Each level excludes the votes of the level below to avoid double counting.
    """
    language_ids = range(1, len(model.languages))
    count_exprs = ", ".join(["0L", *(f"count_if(vote = {i})" for i in language_ids)])
    sum_expr = "array({})".format(
        ", ".join(["0L", *(f"coalesce(sum(votes[{i}]), 0)" for i in language_ids)])
    )
    hosts = materialize(
        aggregate(evidence, ["suffix", "domain", "host"], votes=f"array({count_exprs})")
    )
    corpus_votes = hosts.selectExpr(sum_expr).first()[0]

    levels = hosts.selectExpr("*", "votes AS host_votes").withColumn(
        "corpus_votes", F.lit(corpus_votes)
    )
    for level in ("domain", "suffix"):
        level_votes = aggregate(hosts, [level], **{f"{level}_votes": sum_expr})
        levels = join_dimension(levels, store_sized(level_votes), [level])

    def subtract_votes(level: str, child: str) -> str:
        return f"zip_with({level}_votes, {child}_votes, (all, own) -> all - own)"

    suffix_boosts = []
    for language in model.languages:
        suffixes = [
            suffix for suffix, code in suffix_languages.items() if code == language
        ]
        suffix_boosts.append(
            F.when(F.col("suffix").isin(suffixes), float(suffix_odds)).otherwise(1.0)
        )
    levels = levels.withColumn("tilts", F.array(*suffix_boosts))
    for weights in (
        f"zip_with({subtract_votes('corpus', 'suffix')}, tilts, (n, tilt) -> (n + 1) * tilt)",
        _smooth_votes(subtract_votes("suffix", "domain"), "prior", strength),
        _smooth_votes(subtract_votes("domain", "host"), "prior", strength),
    ):
        prior_expr = "aggregate(weights, 0D, (a, b) -> a + b, sum -> transform(weights, w -> w / sum))"
        levels = levels.withColumn("weights", F.expr(weights)).withColumn(
            "prior", F.expr(prior_expr)
        )
    return levels.select("host", "host_votes", "prior")


def _smooth_votes(votes: str, prior: str, strength: float) -> str:
    return f"zip_with({votes}, {prior}, (n, share) -> n + {float(strength)}D * share)"


def _argmax(scores: str) -> str:
    return f"int(array_position({scores}, array_max({scores})) - 1)"


def _extract_trigram_features(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's hashed trigram (a neutral feature at separators) and the text offsets."""
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    letters = _LETTERS[data]
    trigrams = np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1)
    hashed = trigrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    return np.where(letters, hashed, _FEATURES).astype(np.intp), offsets[:-1]


def _count_features(batches: Batches) -> Iterator[Columns]:
    for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
        for label in batch["label"].unique().to_pylist():
            features, _ = _extract_trigram_features(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            counts = np.bincount(features)[:_FEATURES]
            observed = np.flatnonzero(counts)
            yield {
                "label": [label] * len(observed),
                "feature": observed,
                "n": counts[observed],
            }


def _score_texts(batches: Batches, model: TextModel) -> Iterator[Columns]:
    for batch in iter_chunks(batches, "text", _CHUNK_BYTES):
        features, starts = _extract_trigram_features(batch["text"])
        byte_scores = (row[features] for row in model.log_likelihoods)
        scores = [
            np.add.reduceat(values, starts, dtype=float) for values in byte_scores
        ]
        floors = model.floors[np.argmax(scores, axis=0)] if scores else -1.0
        unknown_scores = floors * np.add.reduceat(
            features < _FEATURES, starts, dtype=float
        )
        yield {
            "known": batch["known"],
            "likelihoods": list(np.column_stack([unknown_scores, *scores])),
        }
