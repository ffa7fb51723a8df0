"""Table schemas and shared helpers for the training corpus operators."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.plans.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<float>"})

# Space, tab, line feed, vertical tab, form feed and carriage return, for a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"

_SAMPLE_LEVELS_PER_HALVING = 64


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to enable column pruning and avoid name collisions."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )


def tokenizer_path(file: str) -> str:
    """Resolve a vocabulary file path, either absolute or relative to ``TOKENIZER_DIR``."""
    return (
        file if os.path.isabs(file) else os.path.join(os.environ["TOKENIZER_DIR"], file)
    )


def bounded_sample(
    docs: DataFrame, max_bytes: int, stratum: str | None = None
) -> DataFrame:
    """Deterministically sample whole documents up to ``max_bytes``, overall or per ``stratum``.

    ``docs`` must have ``doc_id`` and ``text``. Rows are hashed by id into a few thousand sampling
    levels, which are included while their cumulative size fits the budget. This avoids sorting the
    documents, and a stratum that fits is kept in full. Each text counts as its size plus one byte.
    """
    level = f"log2(1D + shiftrightunsigned(xxhash64(doc_id), 1)) * {_SAMPLE_LEVELS_PER_HALVING}"
    candidates = docs.selectExpr(
        "*",
        f"{stratum or 0} AS _stratum",
        f"int({level}) AS _step",
        "octet_length(text) + 1L AS _bytes",
    ).filter(f"_bytes <= {max_bytes}")
    totals = aggregate(
        candidates, ["_stratum", "_step"], _bytes="sum(_bytes)"
    ).selectExpr(
        "_stratum",
        "_step",
        "sum(_bytes) OVER (PARTITION BY _stratum ORDER BY _step) AS _total",
    )
    cutoffs = aggregate(
        totals.filter(f"_total <= {max_bytes}"), ["_stratum"], _last="max(_step)"
    )
    if stratum:
        joined = join_dimension(candidates, store_sized(cutoffs), ["_stratum"], "inner")
    else:
        joined = candidates.withColumn(
            "_last", F.lit(cutoffs.selectExpr("max(_last)").first()[0])
        )
    return joined.filter("_step <= _last").select(docs.columns)


def deduplicate_by_group(docs: DataFrame, group_members: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using the ``doc_id`` and ``stays`` flag of each duplicate group member.

    A retained member that appears several times keeps one row. Ungrouped rows pass through
    unchanged, with no shuffle as long as the list of grouped ids is small enough to broadcast.
    """
    keep_flags = aggregate(
        group_members, ["doc_id"], _stays="bool_or(stays)", _rows="count(*)"
    )
    duplicates = store_sized(keep_flags.filter("NOT _stays OR _rows > 1").drop("_rows"))
    flagged_docs = join_dimension(docs, duplicates, ["doc_id"])
    deduped = flagged_docs.filter("_stays IS NULL")
    if not duplicates.rows.filter("_stays").isEmpty():
        deduped = deduped.unionByName(
            flagged_docs.filter("_stays").dropDuplicates(["doc_id"])
        )
    return deduped.select(docs.columns)
