"""Test that type casting uses all cores, even for a batch in one split of a large staging table."""

import pytest

from batchwright.operators import partitions
from batchwright.operators.conform import conform
from tests.support.made_up import ORDERS


@pytest.mark.parametrize(
    ("batch", "is_shuffled"), [("id < 1000", True), ("id % 8 = 0", False)]
)
def test_repartitions_only_skewed_batches(
    spark, monkeypatch, capsys, batch, is_shuffled
):
    monkeypatch.setattr(partitions, "estimated_bytes", lambda df: 1 << 40)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    columns = (
        f"CAST({'id' if name == 'row_id' else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in ORDERS.extract.columns.items()
    )
    typed_df = conform(
        spark.range(0, 8000, 1, 8).filter(batch).selectExpr(*columns), ORDERS
    )
    typed_df.explain()
    assert ("Exchange" in capsys.readouterr().out) == is_shuffled
    partition_sizes_df = (
        typed_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert [count for _, count in partition_sizes_df.collect()] == [125] * 8
