"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
but the last return only the columns of ``documents``. Empty input produces empty output, and long
texts are never truncated.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from batchwright.llm.corpus import DOCUMENTS, deduplicate_by_group
from batchwright.llm.exact_dedup import find_exact_duplicates
from batchwright.llm.jaccard_join import cluster_by_jaccard
from batchwright.llm.language import UNDETERMINED, identify_languages, train_text_model
from batchwright.llm.packing import pack_pieces
from batchwright.llm.settings import (
    SEQUENCE_TOKENS,
    build_standard_mixed_corpus,
    build_standard_pieces,
)
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.operators.partitions import repartition_if_small
from batchwright.session import build_session
from batchwright.sources.scratch import Scratch, tidy_step
from batchwright.sources.warehouse import read_table

# Pieces include their token ids, so a lane of this many documents takes tens of megabytes.
_DOCUMENTS_PER_LANE = 8192


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, such as those with null or empty text.

    ``lang`` is both the training label and the declared language, and ``source`` is the host. If
    no document has a language label there is nothing to train on, so all rows are kept. Rows with
    a null id are always kept. Duplicate rows are kept or dropped together, and a tie between two
    languages is rejected.
    """
    docs = docs.select(*DOCUMENTS.columns)
    model = train_text_model(docs)
    if model.languages == (UNDETERMINED,):
        return docs
    predictions_df = identify_languages(
        repartition_if_small(docs),
        model,
        declared_column="lang",
        address_column="source",
    )
    rejected_df = (
        predictions_df.filter("NOT accepted").select("doc_id", "accepted").distinct()
    )
    flagged_df = join_dimension(docs, store_sized(rejected_df), ["doc_id"])
    return flagged_df.filter("accepted IS NULL").drop("accepted")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Rows with a null id are kept.

    Keeps the longest text in each group, breaking ties by smallest id. Null and blank texts are
    all treated as equal.
    """
    docs = docs.select(*DOCUMENTS.columns)
    duplicates_df = find_exact_duplicates(repartition_if_small(docs)).filter(
        "group_size > 1"
    )
    return deduplicate_by_group(
        docs, duplicates_df.selectExpr("doc_id", "kept AS stays")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with no words or a null id are always kept. Other duplicate rows are kept only once.
    """
    docs = docs.select(*DOCUMENTS.columns)
    linked_df = cluster_by_jaccard(
        repartition_if_small(docs), count_links=False
    ).filter("is_linked")
    return deduplicate_by_group(
        docs, linked_df.selectExpr("doc_id", "doc_id = class_id AS stays")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id.

    Null or empty texts add nothing to their source's word count. Null is treated as its own source.
    """
    return build_standard_mixed_corpus(docs.select(*DOCUMENTS.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token ids and position.

    Repeated documents are included. A null or empty text yields one piece with only the end token.
    """
    pieces_df = build_standard_pieces(repartition_if_small(docs))
    return pack_pieces(
        pieces_df,
        docs.count(),
        capacity=SEQUENCE_TOKENS,
        lane_documents=_DOCUMENTS_PER_LANE,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, storing each output until the next has been written.

    A stage's intermediate results are cleaned up as soon as it finishes.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        with tidy_step(spark):
            docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(build_session(), tables).write.parquet(output)
