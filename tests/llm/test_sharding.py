"""Test that shards are balanced, contiguous ranges of the globally sorted records."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchwright.llm.queries import sharded_documents
from batchwright.llm.sharding import (
    find_ranges,
    shard_records,
    text_bytes,
    write_shards,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_executed_plan,
    generate_text,
    table,
)


def size_of(row):
    return len((row["text"] or "").encode()) + 1


def shard_by_text(docs, num_shards, **options):
    return shard_records(docs, num_shards, F.col("text"), text_bytes("text"), **options)


def collect_in_shard_order(sharded):
    return sorted(
        sharded.toArrow().to_pylist(), key=lambda row: (row["shard"], row["slot"])
    )


def assert_balanced_and_contiguous(rows, num_shards, tolerance=0.01, size=size_of):
    counts, sizes = Counter(), Counter()
    for row in rows:
        assert row["slot"] == counts[row["shard"]]
        counts[row["shard"]] += 1
        sizes[row["shard"]] += size(row)
    target = sizes.total() / num_shards
    max_row_size = max(map(size, rows))
    assert set(counts) <= set(range(num_shards))
    assert all(
        abs(sizes[shard] - target) <= tolerance * target + max_row_size
        for shard in range(num_shards)
    )


def test_shards_are_sorted_and_balanced_regardless_of_input_partitioning(spark):
    texts = [generate_text(seed, 1 + seed % 7 * (seed % 13)) for seed in range(6000)]
    docs = make_docs_df(spark, texts)
    rows = collect_in_shard_order(shard_by_text(docs, 5))
    assert [(r["text"], r["doc_id"]) for r in rows] == sorted(
        (t, i) for i, t in enumerate(texts)
    )
    assert_balanced_and_contiguous(rows, 5)
    assert {row["size"] for row in rows} == {"extra"}
    assert collect_in_shard_order(shard_by_text(docs.repartition(7), 5)) == rows


def test_oversized_ranges_are_split_until_within_limit(spark):
    loads = spark.range(20_000).selectExpr(
        "struct(id) AS position", "id % 9 AS size", "1L AS rows", "id % 9 / 400 AS load"
    )
    ranges = find_ranges(loads, oversampling=2)
    assert ranges.passes > 1
    assert ranges.rows.sum() == 20_000 and ranges.sizes.max() <= 400 + 8


def test_hot_keys_and_duplicate_rows_are_spread_across_shards(spark, as_if_large):
    rows = [(i, "the same text") for i in range(3000)] + [
        (None, "the same row!")
    ] * 3000
    rows += [(i, f"text {i:08d}") for i in range(3000, 6000)]
    docs = table(spark, rows, "doc_id bigint, text string").repartition(3)
    actual = collect_in_shard_order(shard_by_text(docs, 9, range_rows=500))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert_balanced_and_contiguous(actual, 9)


def test_many_small_records_do_not_skew_partitions(spark):
    sharded = shard_by_text(
        make_docs_df(spark, [""] * 4000 + ["x" * 10**6] * 8), 2, range_rows=20
    )
    partition_counts = sharded.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_counts.collect()) < 1200


def test_edge_case_texts_and_duplicate_rows_get_unique_slots(spark):
    docs = make_docs_df(spark, EDGE_CASE_TEXTS)
    rows = collect_in_shard_order(shard_by_text(docs.union(docs), 30))
    assert Counter(row["text"] for row in rows) == Counter(EDGE_CASE_TEXTS * 2)
    assert [row["text"] for row in rows[:4]] == [None, None, "", ""]
    assert_balanced_and_contiguous(rows, 30)


def test_handles_null_sizes_and_empty_input_and_rejects_double_keys(spark):
    docs = make_docs_df(spark, ["a"] * 40)
    rows = collect_in_shard_order(
        shard_records(docs, 4, F.col("doc_id"), F.lit(None), range_rows=1)
    )
    assert_balanced_and_contiguous(rows, 4, tolerance=0.1, size=lambda row: 1)
    assert shard_by_text(make_docs_df(spark, []), 3).collect() == []
    with pytest.raises(TypeError, match="double"):
        shard_records(docs, 4, F.lit(0.5), F.lit(1))


def test_shards_are_written_in_slot_order_with_one_shuffle(spark, tmp_path):
    sharded = shard_by_text(
        make_docs_df(spark, [generate_text(seed, 20) for seed in range(500)]), 3
    )
    assert get_executed_plan(sharded).count("Exchange") == 1
    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    expected = [(row["slot"], row["text"]) for row in collect_in_shard_order(sharded)]
    assert [(row["slot"], row["text"]) for row in written_rows] == expected


def test_query_shards_every_document_and_colocates_most_duplicates(
    spark, corpus, documents
):
    rows = collect_in_shard_order(sharded_documents(spark, corpus))
    actual = [
        (r["doc_id"], r["size"], r["text_crc32"], r["law"], r["grown_shard"])
        for r in rows
    ]
    assert sorted(actual) == sorted(
        (doc["doc_id"], size_of(doc), zlib.crc32(doc["text"].encode()), "bytes", None)
        for doc in documents
    )
    assert_balanced_and_contiguous(rows, 8, size=lambda row: row["size"])
    checksum_shard_pairs = {(row["text_crc32"], row["shard"]) for row in rows}
    assert len(checksum_shard_pairs) < len({row["text_crc32"] for row in rows}) + 8
