"""Test that a segment rewrite uses one task per bucket to write both unchanged and changed rows."""

from pathlib import Path

import pytest

from batchwright.merging.upsert import FactMerge, repartition_fact
from batchwright.operators.merge import with_match_key
from batchwright.plans.run import TRIAL_RUN
from batchwright.sources.segments import SegmentedTable
from tests.support.executed import executed_plans
from tests.support.made_up import ORDERS, create_warehouse, make_stored_order


@pytest.mark.parametrize("is_arranged", [False, True])
def test_rewrite_shuffles_only_by_bucket_and_writes_one_file_per_bucket(
    spark, tmp_path, as_if_large, monkeypatch, is_arranged
):
    monkeypatch.setattr(SegmentedTable, "_buckets_for", lambda self, size: 3)
    warehouse = create_warehouse(
        spark, tmp_path, orders=[make_stored_order(f"o{n}") for n in range(200)]
    )
    existing_df = with_match_key(warehouse.read(ORDERS.fact), ORDERS)
    if is_arranged:
        repartition_fact(warehouse, ORDERS)
    changed_df = existing_df.filter("order_id LIKE 'o1%'")
    transaction = warehouse.transaction()
    fact = FactMerge(warehouse, ORDERS, TRIAL_RUN).fact
    fact.change(transaction, changed_df, changed_df.fillna({"note": "changed"}))
    with executed_plans(spark) as plans:
        transaction.commit()
    assert any("LeftAnti" in plan for plan in plans)
    assert not any(", 8), ENSURE_REQUIREMENTS" in plan for plan in plans)
    (folder,) = warehouse.folders_of(ORDERS.fact)
    assert len(list(Path(folder.removeprefix("file:")).glob("*.parquet"))) == 3
    assert warehouse.read(ORDERS.fact).selectExpr(
        "count(*)", "count(note)"
    ).first() == (200, 111)
