"""Exact deduplication that avoids data skew when one text dominates the corpus.

Duplicates are aggregated in three stages: within each task before the shuffle, within salted
groups, and finally across salts. Every stage groups by both the full normalized text and its
digest, so a hash collision never merges distinct texts. Only built-in Spark functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.corpus import ASCII_WHITESPACE, select_id_and_text
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    salts: int = 1024,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are duplicates if they match after removing ASCII whitespace. Each group keeps the
    longest original text, breaking ties by smallest id; rows with a null id always rank last.
    Null, empty and blank texts form one group. Repeated rows are each counted and returned with
    the same result. Empty input gives empty output, and other columns are ignored. Texts are
    compared in full regardless of length.

    The final stage receives at most ``salts`` rows per distinct text. The choice of ``digest``
    does not affect grouping; a collision only adds the normalized text to the final join key.
    """
    normalized = (
        select_id_and_text(docs, id_column, text_column)
        .select(
            "doc_id",
            F.expr("struct(doc_id IS NULL, -length(text), doc_id) AS claim"),
            F.regexp_replace("text", f"[{ASCII_WHITESPACE}]+", "").alias("content"),
        )
        .withColumn("digest", digest(F.col("content")))
    )
    groups = _aggregate_duplicates(normalized, salts)

    # Join the group results back to the rows by digest. Unique texts need no lookup entry.
    by_digest = aggregate(
        groups,
        ["digest"],
        texts="count(*)",
        keep_id="min(keep_id)",
        copies="sum(copies)",
    )
    lookup = store_sized(by_digest.filter("copies > 1"))
    join_keys = ["digest"]
    if not lookup.rows.filter("texts > 1").isEmpty():
        lookup = store_sized(groups.filter("copies > 1"))
        join_keys = ["digest", "content"]
    return join_dimension(
        normalized.select("doc_id", *join_keys), lookup, join_keys
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "copies IS NULL OR keep_id <=> doc_id AS kept",
        "digest",
    )


def _aggregate_duplicates(normalized: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content, with its ``keep_id`` and number of ``copies``."""
    # All rows of a task share a salt, so the partial aggregation leaves one row per text and task.
    salted = normalized.selectExpr("*", f"spark_partition_id() % {salts} AS salt")
    per_salt = aggregate(
        salted, ["digest", "salt", "content"], claim="min(claim)", copies="count(*)"
    )
    return aggregate(
        per_salt,
        ["digest", "content"],
        keep_id="min(claim).doc_id",
        copies="sum(copies)",
    )
