"""Test that every query with DuckDB reference SQL returns exactly the reference result."""

import pytest

from batchwright.catalog import get_all_queries
from batchwright.plans.expected import expected_sql
from tests.support.results import assert_same_table, run_in_duckdb
from tests.support.running import LARGE_DATA_CONF, running_ahead

QUERIES = {
    name: query for name, query in get_all_queries().items() if expected_sql(query)
}

# Together, these queries cover every plan that changes for large dimensions or groups.
SIZE_DEPENDENT = [
    "account_for_rows",
    "assign_surrogate_keys",
    "failure_recovery",
    "hiring_funnel",
    "link_candidate_ids",
    "load_run_outcomes",
    "lookup_integrity",
    "lookup_keys",
    "offer_amount_outliers",
    "offer_compensation",
    "step_durations",
    "stream_overdue_loads",
    "suggest_member_matches",
]


def make_query_checker(spark, query_names, data_dir):
    def assert_matches_reference(name):
        query = QUERIES[name]
        assert_same_table(
            get_result(query), run_in_duckdb(expected_sql(query), data_dir)
        )

    with running_ahead(spark, map(QUERIES.get, query_names), data_dir) as get_result:
        yield assert_matches_reference


@pytest.fixture(scope="module", params=["sample", "awkward"])
def check(spark, request):
    yield from make_query_checker(
        spark, QUERIES, request.getfixturevalue(request.param)
    )


@pytest.fixture(scope="module")
def check_as_if_large(spark, awkward):
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    yield from make_query_checker(session, SIZE_DEPENDENT, awkward)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(check, name):
    check(name)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_data_plan_matches_reference_sql(check_as_if_large, name):
    check_as_if_large(name)
