"""Queries that run each corpus operator on its full table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.sql_text import literal
from batchwright.llm.corpus import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from batchwright.llm.exact_dedup import find_exact_duplicates
from batchwright.llm.jaccard_join import cluster_by_jaccard
from batchwright.llm.kneser_ney import train_kneser_ney
from batchwright.llm.language import identify_languages, train_text_model
from batchwright.llm.lexical_search import rank_documents
from batchwright.llm.lm_scoring import score_texts
from batchwright.llm.lm_training import train_language_model
from batchwright.llm.markup import extract_content_text, extract_declared_language
from batchwright.llm.packing import pack_pieces
from batchwright.llm.quality_filter import classify_quality
from batchwright.llm.search import top_inner_products
from batchwright.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, find_secrets
from batchwright.llm.settings import (
    SEQUENCE_TOKENS,
    plan_standard_mix,
    build_standard_pieces,
)
from batchwright.llm.sharding import shard_records, text_bytes
from batchwright.llm.warc import PAGE_ID_PATTERN, read_archives, write_archives
from batchwright.llm.whitening import fit_whitening, group_vectors, whiten
from batchwright.operators.joins import join_dimension, measure_size
from batchwright.operators.partitions import repartition_if_small
from batchwright.plans.tables import Table
from batchwright.sources.scratch import Scratch
from batchwright.sources.warehouse import read_table


def identified_languages(spark: SparkSession, location: str) -> DataFrame:
    """Identify the language of every page and document. Each row has a page id or a document id.

    The text model is trained on the documents' ``lang`` column. Documents have no markup or URL,
    so ``lang`` also serves as their declared language, and ``source`` as their host.
    """
    model = train_text_model(read_table(spark, location, DOCUMENTS))
    documents = _read(spark, location, DOCUMENTS).selectExpr(
        "struct(doc_id, bigint(NULL) AS page_id) AS id",
        "text",
        "lang",
        "source AS address",
    )
    pages = _read(spark, location, PAGES).select(
        F.expr("struct(bigint(NULL) AS doc_id, page_id)"),
        extract_content_text(F.col("html")),
        extract_declared_language(F.col("html")),
        "url",
    )
    predictions = identify_languages(
        documents.union(pages),
        model,
        "id",
        declared_column="lang",
        address_column="address",
    )
    return predictions.select("doc_id.*", *predictions.columns[1:])


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, quantised to 1/256."""
    vectors = _quantise_embeddings(spark, location, "floor(256 * double(x))")
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document with a trigram model trained with one seventh of them held out."""
    docs = _read(spark, location, DOCUMENTS)
    is_held_out = "crc32(string(doc_id)) % 7 = 2"
    model = train_language_model(
        docs.filter(f"NOT {is_held_out}"), Scratch(spark, "model").path
    )
    return score_texts(docs, model).selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{literal(model.tokens)} AS train_tokens",
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans = f"filter(spans, s -> s.kind != '{RANDOM_KIND}')"
    return find_secrets(_read(spark, location, DOCUMENTS)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in PATTERN_KINDS
        ),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    dedup_results = find_exact_duplicates(_read(spark, location, DOCUMENTS))
    return dedup_results.withColumnRenamed("digest", "text_sha256")


def quality_by_perplexity(spark: SparkSession, location: str) -> DataFrame:
    """Classify quality per language with a model trained on high-quality, non-toxic documents."""
    labels = read_table(spark, location, LABELS).filter("quality = 1 AND toxic = 0")
    docs = read_table(spark, location, DOCUMENTS)
    training_docs = join_dimension(
        docs, measure_size(labels.select("doc_id")), ["doc_id"], "inner"
    )
    return classify_quality(repartition_if_small(docs), train_kneser_ney(training_docs))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with its checksum."""
    pieces = build_standard_pieces(_read(spark, location, DOCUMENTS))
    checksummed_pieces = pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    num_docs = read_table(spark, location, DOCUMENTS).count()
    return pack_pieces(checksummed_pieces, num_docs, capacity=SEQUENCE_TOKENS).drop(
        "copy"
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the word count sampled from each document to mix sources at their target weights."""
    return plan_standard_mix(_read(spark, location, DOCUMENTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all pages to WARC archives and read back the record for each page."""
    archive_dir = Scratch(spark, "archives").path
    write_archives(_read(spark, location, PAGES), archive_dir)

    def extract_page_id(record_id: str) -> str:
        return f"try_cast(regexp_extract({record_id}, {literal(PAGE_ID_PATTERN)}) AS bigint)"

    # A revisit record has no payload, but its headers describe that of the original record.
    records = read_archives(spark, archive_dir).withColumn(
        "is_bare", F.expr("record_type = 'revisit'")
    )
    header_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    return records.selectExpr(
        f"{extract_page_id('record_id')} AS page_id",
        "IF(is_bare, bigint(http_headers['content-length']), length(payload)) AS payload_bytes",
        f"IF(is_bare, {header_digest}, sha1(payload)) AS payload_digest",
        "record_type",
        extract_page_id("headers['warc-refers-to']") + " AS refers_to",
    )


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 Jaccard over 5-word shingles."""
    return cluster_by_jaccard(_read(spark, location, DOCUMENTS))


def ranked_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    items = read_table(spark, location, BENCHMARK)
    return rank_documents(items, _read(spark, location, DOCUMENTS), k=10)


def sharded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document a slot in one of 8 byte-balanced shards, with equal texts adjacent."""
    docs = _read(spark, location, DOCUMENTS).selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    return shard_records(docs, 8, F.xxhash64("text"), text_bytes("text")).select(
        "doc_id",
        text_bytes("text").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Project embeddings onto their top 32 principal components, scaled to unit variance.

    Values are first quantised to units of 1/64 and offset by one million. ``deviation`` is a
    vector's exact squared distance from the mean times the squared vector count, or null on 64-bit
    overflow.
    """
    groups = group_vectors(
        _quantise_embeddings(spark, location, "floor(64 * double(x)) + 1000000")
    )
    model = fit_whitening(groups, components=32)
    result = whiten(groups, model)
    n = model.centre.weight
    sums = f"try_cast(array({', '.join(map(str, model.centre.sums))}) AS array<bigint>)"
    diffs = f"zip_with(vector, {sums}, (x, total) -> try_subtract(try_multiply({n}L, x), total))"
    deviation = f"aggregate({diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    exploded_df = result.rows.selectExpr(
        "vec_id", f"{deviation} AS deviation", "whitened"
    ).selectExpr("vec_id", "deviation", "posexplode(whitened) AS (place, whitened)")
    return exploded_df.select(
        "vec_id",
        F.expr("place + 1 AS component"),
        F.expr(f"{n}L AS n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(result.identity_error()).alias("identity_error"),
    )


def _quantise_embeddings(spark: SparkSession, location: str, of_x: str) -> DataFrame:
    """Read embeddings with only finite values and apply SQL expression ``of_x`` to each value x."""
    embeddings = read_table(spark, location, EMBEDDINGS)
    # Guard each element too: Spark may evaluate a downstream filter first, which could overflow.
    quantise_sql = f"transform(embedding, x -> IF(abs(x) < float('inf'), {of_x}, NULL)) AS embedding"
    finite_df = embeddings.filter("forall(embedding, x -> abs(x) < float('inf'))")
    return finite_df.selectExpr("vec_id", quantise_sql)


def _read(spark: SparkSession, location: str, table: Table) -> DataFrame:
    return repartition_if_small(read_table(spark, location, table))
