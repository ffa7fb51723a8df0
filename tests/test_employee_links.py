"""Tests for linking names to employee IDs. All names are fictional."""

from batchwright.lookups.employees import (
    link_names,
    evaluate_links,
    extract_employee_names,
)
from batchwright.plans.applications import APPLICATIONS
from batchwright.sources.inline import create_literal_df
from batchwright.sources.scratch import materialize
from batchwright.sources.warehouse import read_table
from tests.support.made_up import JAN, make_extract_row
from tests.support.results import values

LONG_NAME = " ".join(f"Part{number}" for number in range(3000))
DIRECTORY = [
    *[("01", "Marisol Quenneville")] * 2,
    ("02", "Tobiah Ravenscroft"),
    ("03", "Tobiah Ravenscroft"),
    ("04", "Ingrid Halvorsen"),
    ("05", "Ingrid Halvorson"),
    ("06", "Bo Li"),
    ("07", "Åse Sønderby Müller"),
    ("08", "Müller Sønderby Åse"),
    ("09", LONG_NAME),
    *((f"1{number}", "Not Yet Assigned") for number in range(2000)),
]
EXPECTED_LINKS = {
    " marisol quenneville": "01",
    "Quenneville  Marisol": "01",
    "Maisol Quenneville": "01",
    "Quennevillle Marisol": "01",
    "Marisol Quennevalle": "01",
    "Marisol Qeunneville": "01",
    "MarisolQuenneville": "01",
    "Marisol Kenneville": None,
    "Tobiah Ravenscroft": None,
    "Ravenscroft Tobia": None,
    "Ingrid Halvorsen": "04",
    "Halvorson Ingrid": "05",
    "Inrid Halvorsen": "04",
    "Ingrid Halvorsn": None,
    "Bo Li": "06",
    "Bo Lu": None,
    "Åse Sønderby Müller": "07",
    "Sønderby Åse Müller": None,
    "Not Yet Asigned": None,
    "A Perfect Stranger": None,
    " ".join(reversed(LONG_NAME.split())): "09",
    " ": None,
    None: None,
}


def test_links_only_unambiguous_best_matches(spark, as_if_large):
    directory_df = spark.createDataFrame(DIRECTORY, ["emp_id", "name"])
    names_df = spark.createDataFrame(
        [(name, "stale") for name in [*EXPECTED_LINKS] * 2], ["name", "emp_id"]
    )
    links = (
        link_names(names_df, "name", directory_df).select("name", "emp_id").collect()
    )
    assert len(links) == 2 * len(EXPECTED_LINKS) and dict(links) == EXPECTED_LINKS


def test_directory_entries_require_both_name_and_id(spark):
    texts = [
        " Ann  Lee (007) ",
        "ann  lee(007)",
        "A (1)\n(2)",
        "(3)",
        "0042",
        "Vacant ()",
        None,
    ]
    rows = [make_extract_row(n, JAN, referred_by=text) for n, text in enumerate(texts)]
    directory_df = extract_employee_names(
        create_literal_df(spark, rows, APPLICATIONS.extract.ddl), APPLICATIONS
    )
    assert values(directory_df, "emp_id", "name") == [
        ("007", "ANN  LEE"),
        ("2", "A (1)\n"),
    ]


def test_links_misspelled_names_but_not_held_out_employees(spark, test_data):
    extract_df = read_table(spark, str(test_data / "sf0.1"), APPLICATIONS.extract)
    employees_df = materialize(
        extract_employee_names(extract_df, APPLICATIONS)
        .select("emp_id", "name")
        .distinct()
    )
    position_expr = "1 + int(pmod(xxhash64(name), length(name)))"
    edits = [("", 1), ("X", 0), ("X", 1)]
    typo_exprs = (
        f"overlay(name, '{text}', {position_expr}, {length})" for text, length in edits
    )
    typos_df = employees_df.selectExpr(
        f"explode(array({', '.join(typo_exprs)})) AS name", "emp_id AS true_id"
    )
    links_df = materialize(
        link_names(typos_df, "name", employees_df.filter("crc32(emp_id) % 5 > 0"))
    )
    assert evaluate_links(links_df, "true_id").first().precision > 0.995
    assert (
        evaluate_links(links_df.filter("crc32(true_id) % 5 > 0"), "true_id")
        .first()
        .recall
        > 0.99
    )
