import hashlib
import re

import pytest
from pyspark.sql import functions as F

from batchwright.llm.exact_dedup import find_exact_duplicates, sha256
from batchwright.llm.queries import exact_copies
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    get_executed_plan,
    table,
)


def expected(texts):
    contents = [re.sub(r"[ \t-\r]", "", text or "") for text in texts]
    for doc_id, content in enumerate(contents):
        matching_ids = [i for i, other in enumerate(contents) if other == content]
        keep_id = min(matching_ids, key=lambda i: (-len(texts[i] or ""), i))
        yield doc_id, keep_id, len(matching_ids), keep_id == doc_id


@pytest.mark.parametrize("digest", [sha256, F.length])
def test_groups_by_content_despite_hash_collisions(spark, as_if_large, digest):
    texts = [
        *EDGE_CASE_TEXTS,
        "o n e",
        "one\n\n",
        "two",
        "t wo",
        "😀😀",
        "😀 😀",
        *EDGE_CASE_TEXTS,
    ]
    result_df = find_exact_duplicates(
        make_docs_df(spark, texts).repartition(5), salts=2, digest=digest
    )
    assert sorted(row[:4] for row in result_df.collect()) == list(expected(texts))


def test_skewed_text_is_counted_exactly_without_python_udfs(spark, as_if_large):
    docs = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    result_df = find_exact_duplicates(docs, salts=4)
    sizes_df = result_df.groupBy("group_size").agg(
        F.count("*"), F.count_if("kept"), F.min("keep_id")
    )
    assert sorted(map(tuple, sizes_df.collect())) == [
        (1, 60_000, 60_000, 0),
        (30_000, 30_000, 1, 1),
    ]
    assert not re.search("Python|Arrow|Pandas|Window", get_executed_plan(result_df))


def test_query_matches_brute_force(spark, corpus, documents):
    ids, texts = zip(
        *sorted((doc["doc_id"], doc["text"]) for doc in documents), strict=True
    )
    digests = [
        hashlib.sha256(b"".join(text.encode().split())).hexdigest() for text in texts
    ]
    expected_rows = [
        (ids[i], ids[keep_idx], *rest, digests[i])
        for i, keep_idx, *rest in expected(texts)
    ]
    assert sorted(map(tuple, exact_copies(spark, corpus).collect())) == expected_rows


def test_handles_empty_input_and_null_or_duplicate_ids(spark):
    assert collect_by_id(find_exact_duplicates(make_docs_df(spark, []))) == {}
    rows = [(None, "a  b"), (4, "ab"), (4, "ab"), (None, "alone")]
    result_df = find_exact_duplicates(table(spark, rows, "doc_id bigint, text string"))
    assert [row[:4] for row in result_df.sort("doc_id", "keep_id").collect()] == [
        (None, None, 1, True),
        (None, 4, 3, False),
        *[(4, 4, 3, True)] * 2,
    ]
