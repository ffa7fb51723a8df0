"""Tests that sketch estimates stay within their error bounds."""

from collections import defaultdict

import pytest

from batchwright.plans import rules
from batchwright.quality import queries, sketches
from tests.support.made_up import (
    FEB,
    JAN,
    ORDERS,
    make_extract_row,
    create_warehouse,
    write_tables,
)
from tests.support.row_model import ModelWarehouse, normalize_text, parse_value


@pytest.fixture(params=["awkward", "larger sample"])
def tables(request, awkward, test_data):
    return awkward if request.param == "awkward" else str(test_data / "sf0.01")


def test_distinct_estimates_are_within_five_percent(spark, tables):
    model = ModelWarehouse(tables)
    expected = {}
    for column in queries.KEY_COLUMNS:
        cumulative_keys = set()
        for day in model.dates:
            batch_keys = {normalize_text(row[column]) for row in model.batch(day)} - {
                ""
            }
            cumulative_keys |= batch_keys
            expected[day, column] = pytest.approx(
                [len(batch_keys), len(cumulative_keys)], rel=0.05
            )
    rows = queries.approx_distinct_keys(spark, tables).collect()
    assert {(day, column): estimates for day, column, *estimates in rows} == expected


def test_cumulative_estimate_needs_only_sketches_of_earlier_batches(spark, tmp_path):
    rows = [
        make_extract_row(1, JAN, order_no="A"),
        make_extract_row(2, FEB, order_no="B"),
    ]
    warehouse = create_warehouse(spark, tmp_path, order_extract=rows)
    sketches.store_sketches(warehouse, ORDERS, ["order_no", "note"], [JAN])
    warehouse.replace(
        ORDERS.extract, warehouse.read(ORDERS.extract).filter("row_id = 2")
    )
    sketches_df = sketches.store_sketches(
        warehouse, ORDERS, ["order_no", "note"], [FEB]
    )
    assert sorted(sketches.estimate_distinct_counts(sketches_df).collect()) == [
        (JAN, "note", 0, 0),
        (JAN, "order_no", 1, 1),
        (FEB, "note", 0, 0),
        (FEB, "order_no", 1, 2),
    ]


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    assert_quantile_ranks(spark, tables)


def test_quantiles_handle_amounts_beyond_double_precision(spark, tmp_path):
    amounts = {
        "ONE": ["1", *["123456789012345.6789"] * 100, "999999999999999"],
        "TWO": [f"999999999999999.{n:04d}" for n in range(7000, 10_000)],
        "MIX": [f"{10**11 + n % 3 - 1}.{n:04d}" for n in range(300)],
    }
    offers = [
        {"offer_currency": code, "offer_base": a}
        for code in amounts
        for a in amounts[code]
    ]
    rows = [
        make_extract_row(row_id, JAN, **offer) for row_id, offer in enumerate(offers)
    ]
    assert_quantile_ranks(spark, write_tables(tmp_path, job_app_extract=rows))


def assert_quantile_ranks(spark, tables):
    groups = defaultdict(list)
    for row in ModelWarehouse(tables).extract:
        if (amount := parse_value(rules.DECIMAL, row["offer_base"]) or 0) > 0:
            currency = normalize_text(parse_value(rules.code(3), row["offer_currency"]))
            groups[row["source_extracted_date"], currency].append(amount)
    rows = queries.approx_offer_quantiles(spark, tables).collect()
    assert {row[:2]: row.offers for row in rows} == {
        key: len(g) for key, g in groups.items()
    }
    for day, currency, offer_count, *estimates in rows:
        amounts = groups[day, currency]
        assert (
            min(amounts) <= estimates[0] <= estimates[1] <= estimates[2] <= max(amounts)
        )
        for quantile, estimate in zip([0.05, 0.5, 0.95], estimates, strict=True):
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.01) * offer_count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.01) * offer_count - 1
            )
