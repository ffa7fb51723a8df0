"""Test that each micro-batch rewrites only the affected folders of the current-state table."""

import random

import pytest

from batchwright.sources.inline import create_literal_df
from batchwright.streaming import current_state
from batchwright.streaming.current_state import CurrentStateStream
from tests.support.made_up import (
    APR,
    FEB,
    JAN,
    MAR,
    ORDERS,
    make_extract_row,
    create_warehouse,
)


@pytest.fixture
def job(spark, tmp_path):
    return CurrentStateStream(create_warehouse(spark, tmp_path), ORDERS, ["amount"])


def trigger(job, *orders):
    """Apply (id, batch date, key) rows with amount = id and return the table's current folders."""
    rows = [
        make_extract_row(i, day, order_no=key, total=str(i)) for i, day, key in orders
    ]
    job.apply(
        job.prepare(create_literal_df(job.warehouse.spark, rows, ORDERS.extract.ddl)), 0
    )
    return set(job.warehouse.folders_of(job.table))


def state(job):
    df = job.warehouse.read(job.table).selectExpr(
        "order_key", "amount", "array_sort(listed_in)"
    )
    return sorted(df.collect())


def test_folders_without_changed_keys_are_not_rewritten(job):
    assert trigger(job) == set()
    before = trigger(job, (1, JAN, "A"), (2, FEB, "B"), (3, FEB, "C"), (4, MAR, "D"))
    after = trigger(job, (1, JAN, "A"), (5, MAR, "B"), (6, MAR, "E"))
    assert before - after == {folder for folder in before if f"={FEB}" in folder}
    assert job.warehouse.scan(job.table, list(after - before)).count() == 3
    assert state(job) == [
        ("A", 1, [JAN]),
        ("B", 5, [FEB, MAR]),
        ("C", 3, [FEB]),
        ("D", 4, [MAR]),
        ("E", 6, [MAR]),
    ]


def test_no_op_micro_batch_does_not_commit(job):
    trigger(job, (2, JAN, "A"), (3, FEB, "A"))
    version = job.warehouse.version
    trigger(job, (3, FEB, "A"), (1, JAN, "A"))
    assert job.warehouse.version == version


def test_state_is_order_independent_and_folder_count_is_bounded(job, monkeypatch):
    rng = random.Random(4)
    keys = [f"K{n}" for n in range(40)]
    orders = [(i, rng.choice([JAN, FEB, MAR]), rng.choice(keys)) for i in range(90)]
    rng.shuffle(orders)
    for offset, num_buckets in enumerate([1, 3, 3]):
        monkeypatch.setattr(
            current_state, "bucket_count", lambda *_, count=num_buckets: count
        )
        folders = trigger(job, *orders[offset::3], *orders[:5])
        assert all(folder.endswith(f"_in_{num_buckets}_buckets") for folder in folders)

    monkeypatch.setattr(current_state, "MOST_FOLDERS_PER_BATCH", 2)
    for i in range(100, 103):
        orders.append((i, APR, f"K{i}"))
        assert sum(f"={APR}" in folder for folder in trigger(job, orders[-1])) <= 2

    rows_by_key = {
        key: {(day, i) for i, day, k in orders if k == key} for *_, key in orders
    }
    assert state(job) == sorted(
        (key, max(rows)[1], sorted({day for day, _ in rows}))
        for key, rows in rows_by_key.items()
    )
