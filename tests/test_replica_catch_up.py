"""Tests that replica catch-up finds the latest version of each row using only its keys."""

from batchwright.loads.backlog import load_backlog
from batchwright.loads.job import LoadJob
from batchwright.merging.replica import Replica
from batchwright.plans.run import TRIAL_RUN
from tests.support.executed import executed_plans
from tests.support.made_up import DATED_ORDERS as FEED
from tests.support.made_up import (
    FEB,
    JAN,
    make_extract_row,
    create_warehouse,
    make_stored_order,
)
from tests.support.results import values


def test_rows_changed_by_multiple_commits_are_written_once_without_sort_aggregate(
    spark, tmp_path
):
    records = [
        (JAN, "a", "1"),
        (JAN, "b", "1"),
        (JAN, "c", "1"),
        (FEB, "a", "2"),
        (FEB, "b", "2"),
    ]
    rows = [
        make_extract_row(n, day, order_no=key, note=v)
        for n, (day, key, v) in enumerate(records)
    ]
    orders = [
        make_stored_order("a"),
        make_stored_order("A"),
        make_stored_order("a", sys_id=9, note="0"),
    ]
    source = create_warehouse(spark, tmp_path, FEED, orders=orders, order_extract=rows)
    replica = Replica(source, source, FEED)
    replica.copy_fact()
    load_backlog(LoadJob(source, FEED, TRIAL_RUN), batches_per_commit=1)
    with executed_plans(spark) as plans:
        assert replica.catch_up() == 2
    assert plans and not any("SortAggregate" in plan for plan in plans)
    expected = [("A", "2"), ("a", "0"), ("a", "2"), ("b", "2"), ("c", "1")]
    assert values(source.read(replica.table), "order_id", "note") == expected
