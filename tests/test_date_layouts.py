"""Test that day-first dates are detected by majority vote and parsed correctly on load."""

from datetime import date

import pytest

from batchwright.loads.backlog import load_backlog
from batchwright.loads.job import LoadJob
from batchwright.plans.run import TRIAL_RUN
from batchwright.staging.date_layouts import with_layouts, write_layouts
from tests.support.made_up import APR, FEB, JAN, MAR, make_extract_row, create_warehouse
from tests.support.made_up import DATED_ORDERS as FEED
from tests.support.results import values

PLACED_DATES_BY_BATCH = {
    JAN: ["12/13/2023", "1/2/2023"],
    FEB: [
        " 13/12/2023 8:00",
        "31/1/2024",
        "1/2/2023",
        "1/13/2023",
        "3/3/2024",
        "2023-01-05",
        "?",
    ],
    MAR: ["13/1/2024", "1/13/2024"],
    APR: [None, " "],
}


def test_each_batch_is_parsed_with_its_majority_date_layout(spark, tmp_path):
    inputs = enumerate(
        (day, raw) for day, batch in PLACED_DATES_BY_BATCH.items() for raw in batch
    )
    rows = [
        make_extract_row(n, day, order_no=str(n), placed=raw)
        for n, (day, raw) in inputs
    ]
    warehouse = create_warehouse(spark, tmp_path, FEED, order_extract=rows)
    layouts_df = write_layouts(warehouse, warehouse.read(FEED.extract), FEED)
    assert values(layouts_df, "* EXCEPT (column_name)") == [
        (JAN, 1, 0, 1, "MONTH_FIRST", 0, 0, date(2023, 1, 2), date(2023, 12, 13)),
        (FEB, 1, 2, 1, "DAY_FIRST", 2, 1, date(2023, 1, 5), date(2024, 3, 3)),
        (MAR, 1, 1, 0, "MONTH_FIRST", 1, 0, date(2024, 1, 13), date(2024, 1, 13)),
        (APR, 0, 0, 0, "MONTH_FIRST", 0, 0, None, None),
    ]

    load_backlog(LoadJob(warehouse, with_layouts(FEED, layouts_df), TRIAL_RUN))
    placed_by_id = dict(values(warehouse.read(FEED.fact), "int(order_id)", "placed_on"))
    assert [str(placed_by_id[n]) for n in (1, 2, 4)] == [
        "2023-01-02",
        "2023-12-13",
        "2023-02-01",
    ]
    rejected = values(warehouse.read(FEED.quarantine), "placed")
    assert rejected == [("1/13/2023",), ("13/1/2024",), ("?",)]


def test_day_first_layout_is_rejected_for_non_date_columns():
    with pytest.raises(ValueError, match="total"):
        FEED.reading_day_first({"total": [JAN]})
