"""Tests for deduplicating typed rows to the latest row per key."""

import pytest

from batchwright.loads.staged_batches import StagedBatches
from batchwright.sources.scratch import Scratch
from tests.support.made_up import JAN, ORDERS, make_extract_row, create_warehouse
from tests.support.results import values


@pytest.mark.parametrize(
    ("row_ids", "is_read_twice"), [([1, 1, 2], False), ([1, 2, 2], True)]
)
def test_typed_rows_are_read_twice_only_if_latest_row_has_duplicates(
    spark, tmp_path, capsys, row_ids, is_read_twice
):
    rows = [
        make_extract_row(n, JAN, order_no="once" if n == 3 else "resent")
        for n in [*row_ids, 3]
    ]
    raw_df = create_warehouse(spark, tmp_path, order_extract=rows).read(ORDERS.extract)
    with Scratch(spark, "staged") as scratch:
        staged = StagedBatches(raw_df, ORDERS, scratch)
        staged.latest.explain()
        assert ("Union" in capsys.readouterr().out) == is_read_twice
        assert values(staged.latest, "row_id", "order_id") == [
            (2, "resent"),
            (3, "once"),
        ]
        assert values(staged.set_aside(), "row_id", "reason") == [(1, "SUPERSEDED")]
