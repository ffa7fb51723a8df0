"""Per-task memory during a fact table rewrite stays bounded as the table grows."""

import pytest

from batchwright.merging.upsert import FactMerge, repartition_fact
from batchwright.plans.run import TRIAL_RUN
from batchwright.session import BROADCAST_BYTES
from batchwright.sources import segments
from tests.support.made_up import ORDERS, create_warehouse, make_stored_order
from tests.support.results import values


@pytest.fixture
def warehouse(spark, tmp_path):
    return create_warehouse(
        spark, tmp_path, orders=[make_stored_order(key) for key in ("a", "A", "b")]
    )


def test_bucket_count_scales_with_fact_size(warehouse, monkeypatch):
    monkeypatch.setattr(segments, "estimated_bytes", lambda df: 2 << 30)
    repartition_fact(warehouse, ORDERS)
    assert FactMerge(warehouse, ORDERS, TRIAL_RUN).fact.buckets >= 64
    assert warehouse.read(ORDERS.fact).count() == 3


def test_unchanged_folders_are_not_rewritten_when_fact_size_triples(
    warehouse, monkeypatch
):
    repartition_fact(warehouse, ORDERS)
    fact = FactMerge(warehouse, ORDERS, TRIAL_RUN).fact
    transaction = warehouse.transaction()
    monkeypatch.setattr(
        segments, "estimated_bytes", lambda df: 3 * segments._BUCKET_BYTES // 2
    )
    empty_df = fact.read(fact.folders).limit(0)
    fact.change(transaction, empty_df, empty_df)
    assert transaction.folders_of(ORDERS.fact) == fact.folders


@pytest.mark.parametrize(("limit", "is_sorted"), [(1 << 20, False), (0, True)])
def test_retained_rows_are_sorted_only_when_removed_keys_exceed_broadcast_threshold(
    warehouse, configure, capsys, limit, is_sorted
):
    repartition_fact(warehouse, ORDERS)
    configure(BROADCAST_BYTES, str(limit))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact = FactMerge(warehouse, ORDERS, TRIAL_RUN).fact
    existing_df = fact.read(fact.folders)
    retained_df = fact.replaced(
        existing_df, existing_df.filter("order_id = 'a'"), existing_df.limit(0)
    )
    retained_df.explain()
    assert ("Sort" in capsys.readouterr().out) == is_sorted
    assert values(retained_df, "order_id") == [("A",), ("b",)]
