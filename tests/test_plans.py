"""Tests for physical plan properties that determine performance at scale."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from batchwright.catalog import get_all_queries
from batchwright.lookups.members import with_lookup_ids
from batchwright.merging.upsert import FactMerge, upsert_extract
from batchwright.operators.conform import conform, filter_valid_rows
from batchwright.operators.control import select_batches
from batchwright.operators.partitions import repartition_if_small
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.feed import BATCH_DATE
from batchwright.plans.run import TRIAL_RUN
from batchwright.sources.scratch import materialize
from batchwright.sources.warehouse import Warehouse, open_branch, read_table
from tests.support import made_up
from tests.support.made_up import FEB, JAN, ORDERS, make_extract_row, make_stored_order


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "10000")
    configure("spark.sql.debug.maxToStringFields", "1000")

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, sample, plan_of):
    return lambda name: plan_of(get_all_queries()[name](spark, sample))


def test_batch_filter_is_pushed_down_to_scan(spark, sample, plan_of):
    branch = open_branch(spark, sample)
    single_file_df = branch.read(APPLICATIONS.extract)
    partitioned_df = branch.replace(APPLICATIONS.extract, single_file_df)
    assert re.search(
        r"PushedFilters: \[[^]]*2024-02-01",
        plan_of(select_batches(single_file_df, [FEB])),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-02",
        plan_of(select_batches(partitioned_df, [FEB])),
    )


def test_staging_uses_single_scan_after_hundreds_of_appends(spark, tmp_path, plan_of):
    warehouse = Warehouse.create(spark, str(tmp_path))
    folders = []
    for day in (JAN + timedelta(days=offset) for offset in range(200)):
        folders.append(
            f"{warehouse.new_folder(ORDERS.extract_name)}/{BATCH_DATE}={day}"
        )
        (partition_dir := Path(folders[-1].removeprefix("file:"))).mkdir(parents=True)
        made_up.write_table(
            partition_dir / "rows.parquet", ORDERS.extract, [make_extract_row(1, day)]
        )
        warehouse.transaction().point(ORDERS.extract, folders).commit()
    staging_df = read_table(spark, str(tmp_path), ORDERS.extract)
    assert plan_of(staging_df).count("FileScan") == 1 and "Filter " not in plan_of(
        staging_df
    )
    assert staging_df.select(BATCH_DATE).distinct().count() == 200


def test_fact_is_not_shuffled_after_first_merge(spark, tmp_path, as_if_large, plan_of):
    orders = [
        make_stored_order(f"o{n}", note=str(n * 2654435761 % 2**40))
        for n in range(50_000)
    ]
    rows = [
        make_extract_row(1, JAN, order_no="O7", note="seven"),
        make_extract_row(2, JAN, order_no="new"),
    ]
    warehouse = made_up.create_warehouse(
        spark, tmp_path, orders=orders, order_extract=rows
    )
    upsert_extract(warehouse, ORDERS, TRIAL_RUN)
    merge = FactMerge(warehouse, ORDERS, TRIAL_RUN)
    (undated_folder,) = [folder for folder in merge.fact.folders if "undated" in folder]
    files = list(Path(undated_folder.removeprefix("file:")).glob("*.parquet"))
    assert len(files) == merge.fact.buckets > 1

    typed_df = with_lookup_ids(
        conform(warehouse.read(ORDERS.extract), ORDERS), warehouse, ORDERS
    )
    source_df = materialize(typed_df.withColumn("note", F.lit("changed")))
    changes_df = merge.images(source_df, target_df := merge.stored(source_df))
    images_df = materialize(changes_df)
    merged_df = merge.fact.replaced(
        target_df, images_df.filter("NOT is_final"), images_df.filter("is_final")
    )
    for rows, small_side_shuffles in ((changes_df, 1), (merged_df, 2)):
        assert "Bucketed: true" in (plan := plan_of(rows))
        assert (
            plan.count("Exchange")
            == plan.count("REPARTITION_BY_NUM")
            == small_side_shuffles
        )
    assert (merged_df.count(), merged_df.filter("note = 'changed'").count()) == (
        50_001,
        2,
    )


def test_cleaning_prunes_columns_and_does_not_shuffle(query_plan):
    plan = query_plan("extract_employee_ids")
    assert "struct<row_id:bigint,reports_to_manager:string,referred_by:string>" in plan
    assert "Exchange" not in plan


def test_filter_valid_rows_parses_each_date_once(spark, sample, plan_of):
    conformed_df = conform(
        read_table(spark, sample, APPLICATIONS.extract), APPLICATIONS
    )
    plan = plan_of(filter_valid_rows(conformed_df, APPLICATIONS))
    assert plan.count("$3-$1-$2") == len(APPLICATIONS.fields_of_kind("date"))


def test_change_detection_shuffles_each_side_once_without_python_udfs(
    configure, query_plan
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = query_plan("detect_changes")
    assert len(re.findall(r"Exchange hashpartitioning\(app_key", plan)) == 2
    assert "partial_max_by" in plan
    assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_lookup_above_broadcast_threshold_broadcasts_only_hot_keys(
    as_if_large, query_plan
):
    plan = query_plan("hiring_funnel")
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) == {"_key_hash"}
    assert "SortMergeJoin [_key#" in plan


def test_ids_are_looked_up_after_deduplication(query_plan):
    downstream, _, upstream = query_plan("detect_changes").partition("partial_max_by")
    assert (
        "AS job_offr_stat_typ_id" in downstream
        and "AS job_offr_stat_typ_id" not in upstream
    )


def test_rank_limit_is_applied_before_shuffle(query_plan):
    assert re.search(r"WindowGroupLimit .* Partial", query_plan("top_referrers"))


def test_repartitions_only_inputs_that_leave_cores_idle(spark):
    cores = spark.sparkContext.defaultParallelism

    def is_repartitioned(megabytes, splits):
        df = spark.range(0, int(megabytes * 2**20 / 8), numPartitions=splits)
        return repartition_if_small(df) is not df

    assert is_repartitioned(2, splits=1)
    assert not is_repartitioned(0.5, splits=1)
    assert not is_repartitioned(5 * cores, splits=cores)
    assert not is_repartitioned(200 * cores, splits=cores)
