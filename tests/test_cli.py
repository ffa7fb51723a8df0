"""End-to-end tests of the warehouse lifecycle through the CLI."""

import csv
import json

import pyarrow as pa
import pyarrow.parquet as pq

from batchwright.cli import main
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.tables import REGISTRY_PARTS, SOURCE_REGISTRY
from batchwright.sources.warehouse import read_table
from tests.support.made_up import FEB, JAN, arrival, write_table, write_tables


def deliver(inbox, day, **overrides):
    folder = inbox / f"extract-{day}"
    folder.mkdir(parents=True, exist_ok=True)
    metadata = {"source_extracted_date": day, "loaded_at": arrival(day).isoformat()}
    with open(folder / "applications.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, APPLICATIONS.extract.columns)
        writer.writeheader()
        writer.writerow(
            {"row_id": day.month, "application_id": "A-1", **metadata, **overrides}
        )


def test_land_load_correct_and_export(spark, tmp_path, capsys):
    warehouse = tmp_path / "warehouse"
    inbox = tmp_path / "inbox"

    def run_cli(command, *args, expect_failure=False):
        error = main([command, str(warehouse), *map(str, args)])
        assert bool(error) == expect_failure, error
        return capsys.readouterr().out.splitlines()

    run_cli("init", write_tables(tmp_path / "tables"))
    deliver(inbox, JAN, rar_status="Offer Sent", created_date_time="1/5/2024")
    deliver(inbox, FEB, rar_status="Accepted", created_date_time="next week")
    assert run_cli("land", inbox, "--crlf") == ["2024-01-01", "2024-02-01"]
    outcomes = [
        json.loads(line)["outcome"] for line in run_cli("catch-up", expect_failure=True)
    ]
    assert outcomes == ["LOADED", "FAILED"]

    run_cli("query", "conversion_errors", "--output", tmp_path / "errors")
    assert pq.read_table(tmp_path / "errors")["raw_value"].to_pylist() == ["next week"]

    deliver(inbox, FEB, rar_status="Accepted", created_date_time="2024-01-05")
    run_cli("land", inbox, "--crlf", "--date", FEB)
    assert [json.loads(line)["updated"] for line in run_cli("load")] == [1]
    assert run_cli("load") == run_cli("load-lookups") == []

    assert run_cli("compact-lookups") == run_cli("summarize") == []
    assert any("/job_app/" in folder for folder in run_cli("unused-folders"))
    (exported,) = spark.read.parquet(*run_cli("export")).collect()
    assert (exported.job_offr_stat_typ_name, exported.create_month) == ("Accepted", JAN)


def test_day_first_dates_replica_employee_links_and_erasure(spark, tmp_path, capsys):
    def run_cli(command, *args):
        assert main([command, str(tmp_path / "warehouse"), *map(str, args)]) is None
        return capsys.readouterr().out.splitlines()

    def write_input(column, value):
        pq.write_table(pa.table({column: [value]}), tmp_path / f"{column}.parquet")
        return tmp_path / f"{column}.parquet"

    # The candidate and the manager are fictional.
    people = {"candidate_id": "C-1", "reports_to_manager": "Marisol Quenneville (042)"}
    run_cli("init", write_tables(tmp_path / "tables"))
    deliver(tmp_path / "inbox", FEB, created_date_time="13/1/2024", **people)
    run_cli("land", tmp_path / "inbox", "--crlf")
    assert run_cli("replicate", tmp_path / "copy") == ["0 commits applied, up to 0"]
    assert [json.loads(line)["day_first"] for line in run_cli("detect-layouts")] == [1]
    assert [json.loads(line)["inserted"] for line in run_cli("load")] == [1]
    assert run_cli("replicate", tmp_path / "copy") == ["1 commits applied, up to 1"]
    assert run_cli("arrange") == run_cli("expire-images", 1) == []

    run_cli(
        "link-names",
        write_input("who", "Quenneville Marisol"),
        "who",
        tmp_path / "links",
    )
    assert pq.read_table(tmp_path / "links")["emp_id"].to_pylist() == ["042"]
    assert any(
        "/job_app_extract/" in path
        for path in run_cli("erase", write_input("id", "c-1"))
    )
    assert read_table(spark, str(tmp_path / "warehouse"), APPLICATIONS.fact).isEmpty()


def test_init_accepts_normalized_registry_tables(spark, tmp_path):
    rows_per_table = [[(4, 1), (5, 1)], [(4, "Shop")], [(1, "Web")]]
    for table, rows in zip(REGISTRY_PARTS, rows_per_table, strict=True):
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        write_table(tmp_path / f"{table.name}.parquet", table, records)
    main(["init", str(tmp_path / "warehouse"), str(tmp_path)])
    registry_df = read_table(spark, str(tmp_path / "warehouse"), SOURCE_REGISTRY)
    assert registry_df.collect() == [(4, 1, "Shop", "Web")]
