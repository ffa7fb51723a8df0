"""Test that every query runs against a new warehouse whose tables are all empty."""

import pytest

from batchwright.catalog import get_all_queries
from tests.support.made_up import write_tables
from tests.support.running import running_ahead

# Expected row counts for queries that return rows even on empty input.
ROWS = {
    "resolve_source_system": 1,
    "restart_after_stop": 3,
    "deliver_log_after_stop": 4,
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    empty_tables_dir = write_tables(tmp_path_factory.mktemp("empty"))
    with running_ahead(
        spark, get_all_queries().values(), empty_tables_dir
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("name", get_all_queries())
def test_query_on_empty_tables(result_of, name):
    assert result_of(get_all_queries()[name]).num_rows == ROWS.get(name, 0)
