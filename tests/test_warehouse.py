"""Test warehouse commit atomicity, snapshot isolation, branches and scratch storage."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from batchwright.plans.tables import Table
from batchwright.sources.scratch import Scratch, get_scratch_root
from batchwright.sources.warehouse import (
    CommitConflict,
    Warehouse,
    open_branch,
    open_tables,
)

LEFT = Table("left_table", {"id": "bigint"})
RIGHT = Table("right_table", {"id": "bigint"}, owner=LEFT.name)
DATED = Table("dated_table", {"id": "bigint", "day": "date"}, partitioned_by="day")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(spark, str(tmp_path / "a warehouse"))


def ids(tables, table):
    return sorted(row.id for row in tables.read(table).collect())


def dated(spark, start, end):
    """Build a DataFrame with even ids dated January 1 and odd ids dated January 2."""
    return spark.range(start, end).selectExpr(
        "id", "make_date(2024, 1, 1 + id % 2) AS day"
    )


def reopen_warehouse(warehouse):
    return open_tables(warehouse.spark, warehouse.root.path)


def test_writes_are_invisible_until_commit_and_refresh(spark, warehouse):
    transaction = (
        warehouse.transaction()
        .append(LEFT, spark.range(1))
        .append(RIGHT, spark.range(2))
    )
    transaction.write()
    reader = reopen_warehouse(warehouse)
    assert (ids(reader, LEFT), ids(reader, RIGHT)) == ([], [])
    transaction.commit()
    assert ids(reader, LEFT) == []
    reader.refresh()
    assert (ids(reader, LEFT), ids(reader, RIGHT)) == ([0], [0, 1])


def test_failed_write_aborts_entire_transaction(spark, warehouse):
    failing_df = spark.range(1).selectExpr(
        "IF(id = 0, raise_error('made-up fault'), id) AS id"
    )
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.transaction().append(LEFT, spark.range(1)).append(
            RIGHT, failing_df
        ).commit()
    assert reopen_warehouse(warehouse).version == 0


def test_table_can_be_overwritten_by_query_that_reads_it(spark, warehouse):
    old_df = warehouse.replace(LEFT, spark.range(2))
    old_folders = warehouse.folders_of(LEFT)
    warehouse.replace(LEFT, old_df.selectExpr("id + 10 AS id"))
    assert ids(warehouse, LEFT) == [10, 11]
    assert old_df.count() == 2
    assert warehouse.unused_folders() == old_folders


def test_partition_overwrite_orphans_only_the_replaced_folder(spark, warehouse):
    warehouse.replace(DATED, dated(spark, 0, 4))
    jan_1_folder, jan_2_folder = warehouse.folders_of(DATED)
    transaction = warehouse.transaction().drop_dates(DATED, [date(2024, 1, 1)])
    transaction.append(DATED, dated(spark, 8, 9)).commit()
    assert ids(reopen_warehouse(warehouse), DATED) == [1, 3, 8]
    assert jan_2_folder in warehouse.folders_of(DATED)
    assert warehouse.unused_folders() == [jan_1_folder]


def test_concurrent_writes_conflict_only_for_same_owner(spark, warehouse):
    concurrent_writer = reopen_warehouse(warehouse)
    warehouse.replace(LEFT, spark.range(1))
    concurrent_writer.replace(DATED, dated(spark, 0, 2))
    with pytest.raises(CommitConflict, match="left_table"):
        concurrent_writer.replace(LEFT, spark.range(3))
    reader = reopen_warehouse(warehouse)
    assert (ids(reader, LEFT), ids(reader, DATED)) == ([0], [0, 1])


def test_tables_and_commits_require_single_owner(spark, warehouse):
    warehouse.replace(LEFT, spark.range(1))
    with pytest.raises(CommitConflict, match="written by left_table"):
        warehouse.replace(replace(LEFT, owner="another"), spark.range(2))
    with pytest.raises(ValueError, match="cannot be committed with"):
        warehouse.transaction().append(LEFT, spark.range(1)).append(
            DATED, dated(spark, 0, 1)
        )


def test_create_raises_if_warehouse_exists(spark, warehouse):
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, warehouse.root.path)


def test_branch_writes_do_not_modify_base_warehouse(spark, warehouse):
    warehouse.replace(LEFT, spark.range(1))
    branch = open_branch(spark, warehouse.root.path)
    branch.transaction().append(LEFT, spark.range(5, 6)).commit()
    assert (ids(branch, LEFT), ids(reopen_warehouse(warehouse), LEFT)) == ([0, 5], [0])


def test_branch_reads_both_base_and_branch_partitions(spark, warehouse):
    warehouse.replace(DATED, dated(spark, 0, 2))
    branch = open_branch(spark, warehouse.root.path)
    branch.transaction().append(DATED, dated(spark, 2, 3)).commit()
    assert ids(branch, DATED) == [0, 1, 2]


def test_reading_missing_table_from_plain_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="left_table"):
        open_tables(spark, str(tmp_path)).read(LEFT)


def test_scratch_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with Scratch(spark, "test") as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        scratch_dir = Path(scratch.path.removeprefix("file:"))
        assert scratch_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
