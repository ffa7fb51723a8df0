"""Check the queries that can be expressed in SQL against their DuckDB reference SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from batchwright.llm import queries
from batchwright.plans.expected import expected_sql
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support.results import assert_same_table, run_in_duckdb


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "o n e",
        "o\tn\ne",
        "é" * 499,
        "é" * 500,
        "é" * 500,
    ]
    nan, inf = float("nan"), float("inf")
    vectors = [
        [0.5, -0.25],
        None,
        [0.5, None],
        [nan, 1],
        [1, -inf],
        [],
        [0.5],
        [-0.001, 0.7],
    ] * 14
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "benchmark": {"item_id": range(len(EDGE_CASE_TEXTS)), "text": EDGE_CASE_TEXTS},
        "pages": {
            "page_id": range(-3, len(texts) - 3),
            "url": texts[::-1],
            "html": texts,
        },
        "embeddings": {
            "vec_id": range(-50, len(vectors) - 50),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["corpus", "odd_corpus"])
@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.exact_copies,
        queries.archived_pages,
        queries.ranked_documents,
    ],
)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(
        query(spark, data_dir).toArrow(), run_in_duckdb(expected_sql(query), data_dir)
    )
