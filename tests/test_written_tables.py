"""Test the contents and partition layout of tables written by staging and export jobs."""

from datetime import date
from pathlib import Path

from batchwright.plans.applications import APPLICATIONS
from batchwright.reports.export import export_applications
from batchwright.staging.tables import write_typed_extract
from tests.support.made_up import FEB, JAN, ORDERS, make_extract_row, create_warehouse


def folders(warehouse, table_name):
    return sorted(Path(folder).name for folder in warehouse.folders[table_name])


def test_extract_is_split_into_typed_and_rejected_rows_and_partitioned_by_date(
    spark, tmp_path
):
    valid_row = make_extract_row(1, JAN, order_no="A")
    invalid_row = make_extract_row(2, FEB, order_no="B", total="?")
    warehouse = create_warehouse(
        spark,
        tmp_path,
        order_extract=[valid_row, valid_row, invalid_row, make_extract_row(3, FEB)],
    )
    typed_df, rejected_df = write_typed_extract(warehouse, ORDERS)
    assert typed_df.select("row_id", "sys_id").collect() == [(1, 4), (1, 4)]
    rejected_rows = rejected_df.select("row_id", "total", "reason").collect()
    assert sorted(rejected_rows) == [(2, "?", "BAD_VALUE"), (3, None, "BLANK_KEY")]
    assert folders(warehouse, "order_extract_typed") == [
        "source_extracted_date=2024-01-01"
    ]


def test_export_overwrites_previous_output_and_retains_null_date_rows(spark, tmp_path):
    system_values = dict(zip(APPLICATIONS.system_columns, (4, 1), strict=True))
    create_dates = {"dated": date(2024, 1, 31), "undated": None}
    rows = [
        {"job_app_id": k, "job_app_create_date": day, **system_values}
        for k, day in create_dates.items()
    ]
    warehouse = create_warehouse(spark, tmp_path, APPLICATIONS, job_app=rows)
    export_applications(warehouse)
    null_partition = "create_month=__HIVE_DEFAULT_PARTITION__"
    assert folders(warehouse, "job_app_export") == [
        "create_month=2024-01-01",
        null_partition,
    ]

    fact = APPLICATIONS.fact
    warehouse.replace(fact, warehouse.read(fact).filter("job_app_id = 'undated'"))
    exported_df = export_applications(warehouse).select("job_app_id", "create_month")
    assert exported_df.collect() == [("undated", None)]
    assert folders(warehouse, "job_app_export") == [null_partition]
