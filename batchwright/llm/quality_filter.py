"""Classify text quality by perplexity under a model trained on trusted text; lower is better.

Perplexity is not comparable across languages, so each language gets its own quantile threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.llm.corpus import ASCII_WHITESPACE, sanitize_text
from batchwright.llm.kneser_ney import KneserNey, compute_perplexities
from batchwright.llm.tasks import releasing_shuffles
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import Sized, join_dimension, store_sized
from batchwright.sources.scratch import materialize

# Perplexities are ranked with a two-level histogram: bands, then sub-bands (``grade``) 0.02% apart.
_BANDS_PER_DECADE = 50
_SUBBANDS_PER_BAND = 200


def classify_quality(
    docs: DataFrame,
    model: KneserNey,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    *,
    keep_share: float = 0.9,
) -> DataFrame:
    """Flag the documents to keep using a per-language perplexity threshold.

    Returns one row per ``doc_id`` with ``lang``, ``n_tokens``, ``perplexity``, ``in_fit``,
    ``threshold`` and ``keep``.

    A language's threshold is the ``keep_share`` quantile of its perplexities, rounded up to the
    next sub-band. It is computed from exact histogram counts, which avoids sorting the documents.
    Ties at the threshold are all kept. Training texts (``in_fit``) are classified too, but are
    excluded from the quantile because the model has memorised them. A language with only training
    texts has no threshold.

    Null, empty or blank texts are never kept and are excluded from the quantile. Long texts are
    not truncated. A null language forms its own group. Rows with the same id are treated as one
    document with language ``min(lang)``, and rows with a null id are dropped. Empty input gives
    empty output, and other columns are ignored.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1")
    input_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(language_column).alias("lang"),
        F.xxhash64(sanitize_text(text_column)).alias("text_hash"),
        sanitize_text(text_column).rlike(f"[^{ASCII_WHITESPACE}]").alias("has_words"),
    )
    training_hashes = Sized(
        model.fitted.rows.selectExpr("*", "true AS in_fit"), model.fitted.size
    )
    metadata_df = aggregate(
        join_dimension(input_df, training_hashes, ["text_hash"]),
        ["doc_id"],
        language="struct(min(lang) AS lang)",
        has_words="bool_or(has_words)",
        in_fit="count(in_fit) > 0",
    )
    scored_df = compute_perplexities(docs, model, id_column, text_column).join(
        metadata_df, "doc_id"
    )
    subband_sql = (
        f"ceil(log10(perplexity) * {_BANDS_PER_DECADE * _SUBBANDS_PER_BAND}) AS grade"
    )
    with releasing_shuffles(docs.sparkSession):
        bucketed_df = materialize(
            scored_df.selectExpr(
                "*", subband_sql, f"grade DIV {_SUBBANDS_PER_BAND} AS band"
            )
        )

    eligible_df = bucketed_df.filter("has_words AND NOT in_fit")
    band_counts = aggregate(eligible_df, ["language", "band"], n="count(*)").selectExpr(
        "*", f"ceil({keep_share}BD * sum(n) OVER (PARTITION BY language)) AS place"
    )
    cutoff_bands = store_sized(_find_bucket_at_rank(band_counts, "band"))
    in_band_df = join_dimension(
        eligible_df, cutoff_bands, ["language", "band"], "inner"
    )
    subband_counts = aggregate(in_band_df, ["language", "grade", "place"], n="count(*)")
    thresholds = store_sized(
        _find_bucket_at_rank(subband_counts, "grade").selectExpr(
            "language", "grade AS last_grade"
        )
    )
    return join_dimension(bucketed_df, thresholds, ["language"]).selectExpr(
        "doc_id",
        "language.lang",
        "n_tokens",
        "perplexity",
        "in_fit",
        f"pow(10, last_grade / {_BANDS_PER_DECADE * _SUBBANDS_PER_BAND}) AS threshold",
        "has_words AND (grade > last_grade) IS NOT TRUE AS keep",
    )


def _find_bucket_at_rank(counts: DataFrame, bucket_column: str) -> DataFrame:
    """Return each language's bucket containing rank ``place``, and the rank within that bucket."""
    preceding_count = (
        f"sum(n) OVER (PARTITION BY language ORDER BY {bucket_column}) - n"
    )
    ranked_df = counts.selectExpr(
        "language", bucket_column, "n", f"bigint(place - ({preceding_count})) AS place"
    )
    return ranked_df.filter("place BETWEEN 1 AND n").drop("n")
