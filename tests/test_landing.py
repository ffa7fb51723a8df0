"""Tests for landing well-formed and malformed delimited files. All data is synthetic."""

import csv
from datetime import datetime

import pytest

from batchwright.loads.job import LoadJob
from batchwright.plans.run import TRIAL_RUN
from batchwright.sources.delimited import WHOLE_FILE_BYTES, land_files
from batchwright.sources.warehouse import Warehouse
from tests.support.made_up import (
    FEB,
    JAN,
    MAR,
    ORDERS,
    arrival,
    make_extract_row,
    create_warehouse,
)

HEADER = list(ORDERS.extract.columns)
ARRIVAL_TIME = datetime(2024, 3, 10, 2, 30, 0, 123456)

NOTES = [
    *[
        "  padded  ",
        " ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
        "end\\",
        "\t",
        "#",
        "007",
    ],
    *[
        "line\nbreak",
        "\n",
        "cr\rlf\r\n",
        "NULL",
        "N/A",
        "\\N",
        "Ærø 😀",
        "﻿",
        "x" * 50_000,
    ],
]


def deliver(inbox, day, records, header=HEADER, line_end="\n"):
    folder = inbox / day.isoformat()
    folder.mkdir(parents=True, exist_ok=True)
    with open(folder / "extract.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *records])


def record(row_id, day, note="plain"):
    return [row_id, "A", "", "", "", note, day, ARRIVAL_TIME.isoformat()]


def staged(warehouse):
    staged_df = Warehouse(warehouse.spark, warehouse.root.path).read(ORDERS.extract)
    return sorted(
        (row.row_id, row.source_extracted_date) for row in staged_df.collect()
    )


parametrize_readers = pytest.mark.parametrize(
    "limit", [WHOLE_FILE_BYTES, 0], ids=["whole", "in splits"]
)


@parametrize_readers
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_special_characters(spark, tmp_path, line_end, limit):
    records = [record(row_id, JAN, note) for row_id, note in enumerate(NOTES)]
    deliver(tmp_path / "inbox", JAN, records, line_end=line_end)
    warehouse = create_warehouse(spark, tmp_path)
    land_files(
        warehouse, ORDERS, str(tmp_path / "inbox"), None, limit, lineSep=line_end
    )
    assert sorted(warehouse.read(ORDERS.extract).collect()) == [
        (row_id, "A", None, None, None, note, JAN, ARRIVAL_TIME)
        for row_id, note in enumerate(NOTES)
    ]


def test_file_with_multiline_fields_is_split_across_tasks(
    spark, tmp_path, configure, as_if_large
):
    embedded_record = ",".join(map(str, record(0, JAN))) + "\n"
    notes = [*NOTES[:-1], embedded_record * 400, '"\n"', "\n" * 200, 'a\n""\nb'] * 12
    records = [record(row_id, JAN, note) for row_id, note in enumerate(notes)]
    for row in records[::3]:
        row[2] = "two fields\nwith breaks"
    deliver(tmp_path / "inbox", JAN, records)
    warehouse = create_warehouse(spark, tmp_path)
    configure("spark.sql.files.maxPartitionBytes", "9000")
    land_files(warehouse, ORDERS, str(tmp_path / "inbox"), whole_file_bytes=100_000)

    assert len(list(tmp_path.glob("warehouse/data/order_extract/**/*.parquet"))) >= 8
    landed_rows = (
        warehouse.read(ORDERS.extract).select("row_id", "status", "note").collect()
    )
    assert sorted(landed_rows) == [(row[0], row[2] or None, row[5]) for row in records]


@pytest.mark.parametrize("strays", [1, 2])
def test_unescaped_quotes_raise_instead_of_dropping_records(spark, tmp_path, strays):
    deliver(
        tmp_path / "inbox", JAN, [record(row_id, JAN, "5? disk") for row_id in range(3)]
    )
    file = tmp_path / "inbox" / JAN.isoformat() / "extract.csv"
    file.write_text(file.read_text().replace("?", '"', strays))
    with pytest.raises(Exception, match="holds a stray quote"):
        land_files(
            create_warehouse(spark, tmp_path), ORDERS, str(tmp_path / "inbox"), None, 0
        )


def test_landing_a_date_again_overwrites_only_that_date(spark, tmp_path):
    inbox = tmp_path / "inbox"
    existing_rows = [make_extract_row(1, JAN), make_extract_row(9, MAR)]
    warehouse = create_warehouse(spark, tmp_path, order_extract=existing_rows)
    deliver(inbox, JAN, [record(2, JAN), record(2, JAN)])
    deliver(inbox, FEB, [record(3, FEB)])
    assert land_files(warehouse, ORDERS, str(inbox)) == [JAN, FEB]

    deliver(inbox, JAN, [record(4, JAN)])
    deliver(inbox, FEB, [record(5, FEB)])
    land_files(warehouse, ORDERS, str(inbox), [FEB])
    assert staged(warehouse) == [(2, JAN), (2, JAN), (5, FEB), (9, MAR)]


@pytest.mark.parametrize(
    ("header", "faulty"),
    [
        ([HEADER[0], HEADER[2], HEADER[1], *HEADER[3:]], record(2, JAN)),
        (HEADER, record(2, JAN)[:-1]),
        (HEADER, [*record(2, JAN), "surplus"]),
        (HEADER, record("two", JAN)),
        (HEADER, record("", JAN)),
        (HEADER, record(2, FEB)),
    ],
    ids=["header", "short record", "long record", "bad id", "no id", "other date"],
)
@parametrize_readers
def test_malformed_file_leaves_staging_unchanged(
    spark, tmp_path, header, faulty, limit
):
    warehouse = create_warehouse(
        spark, tmp_path, order_extract=[make_extract_row(1, JAN)]
    )
    deliver(tmp_path / "inbox", JAN, [faulty], header)
    read_error_pattern = (
        "FAILED_READ_FILE" if limit else "MALFORMED_RECORD|not the header"
    )
    with pytest.raises(Exception, match=f"{read_error_pattern}|lacks its id"):
        land_files(warehouse, ORDERS, str(tmp_path / "inbox"), whole_file_bytes=limit)
    assert staged(warehouse) == [(1, JAN)]


def test_requested_date_without_files_raises(spark, tmp_path):
    warehouse = create_warehouse(
        spark, tmp_path, order_extract=[make_extract_row(1, JAN)]
    )
    deliver(tmp_path / "inbox", FEB, [record(2, FEB)])
    with pytest.raises(FileNotFoundError, match="2024-01-01"):
        land_files(warehouse, ORDERS, str(tmp_path / "inbox"), [JAN, FEB])


@pytest.mark.parametrize("with_header", [False, True])
def test_folder_without_rows_does_not_overwrite_staged_data(
    spark, tmp_path, with_header
):
    warehouse = create_warehouse(
        spark, tmp_path, order_extract=[make_extract_row(1, JAN)]
    )
    deliver(tmp_path / "inbox", FEB, [record(2, FEB)])
    (tmp_path / "inbox" / JAN.isoformat()).mkdir()
    if with_header:
        deliver(tmp_path / "inbox", JAN, [])
    with pytest.raises(FileNotFoundError, match="no rows for 2024-01-01"):
        land_files(warehouse, ORDERS, str(tmp_path / "inbox"))
    assert staged(warehouse) == [(1, JAN)]


def test_batch_discovery_does_not_scan_landed_files(spark, tmp_path):
    warehouse = create_warehouse(
        spark, tmp_path, order_extract=[make_extract_row(1, MAR)]
    )
    for day, row_count in [(JAN, 5), (FEB, 1), (JAN, 2)]:
        deliver(
            tmp_path / "inbox",
            day,
            [record(row_id, day) for row_id in range(row_count)],
        )
        land_files(warehouse, ORDERS, str(tmp_path / "inbox"), [day])
    for file in tmp_path.glob("warehouse/data/order_extract/**/*.parquet"):
        file.write_text("made up: this is no longer Parquet")
    batches = LoadJob(warehouse, ORDERS, TRIAL_RUN).find_batches().of_fact
    assert [(b.src_file_date, b.batch_rows, b.last_loaded_at) for b in batches] == [
        (JAN, 2, ARRIVAL_TIME),
        (FEB, 1, ARRIVAL_TIME),
        (MAR, 1, arrival(MAR)),
    ]
