"""Test value parsing rules against explicit cases and the row model, and as SQL functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from batchwright.functions.registry import register_sql_functions
from batchwright.functions.sql_text import literal
from batchwright.functions.times import hour_start, micros_between
from batchwright.plans import rules
from batchwright.sources.inline import create_literal_df
from tests.support.row_model import parse_value

APRIL_10 = date(2024, 4, 10)

# Each case is (rule, {input: parsed value}, inputs parsed as null). Malformed inputs are synthetic.
CASES = {
    "category": (rules.CATEGORY, {" a  b ": "a  b", "\t": "\t", " x": " x"}, []),
    "text": (rules.text(3), {" abcd": "abc", "ab d": "ab ", "😀😀😀😀": "😀😀😀"}, []),
    "code": (rules.code(3), {"EURO": "EUR", " gb": "gb ", "€": "€  "}, []),
    "flag": (
        rules.FLAG,
        {"Yes": 1, "true": 1, " No ": 0, "FALSE": 0},
        ["1", "0", "Y", "Yes\t"],
    ),
    "employee": (
        rules.EMPLOYEE,
        {"42": "42", "Name (On Leave) (0042) ": "0042", "(1)(2)": "2"},
        [
            "unknown",
            "E-20417",
            "(5521) front desk",
            "()",
            "12)",
            "(12",
            "٤٢",
            "42\n",
            "(42)\n",
        ],
    ),
    "smallint": (
        rules.integer("smallint"),
        {"7": 7, "-32768": -32768, "+007": 7, "0" * 50 + "1": 1},
        ["1.0", "32768", "Yes", "1,500", "+", "7\n", "\t7", "7S"],
    ),
    "decimal": (
        rules.DECIMAL,
        {
            "1.23455": Decimal("1.2346"),
            "-1.23455": Decimal("-1.2346"),
            ".5": Decimal("0.5"),
            "+5.": Decimal(5),
            "0" * 50 + "1": Decimal(1),
            "0.00004" + "9" * 50: Decimal(0),
            "999999999999999.99994": Decimal("999999999999999.9999"),
        },
        ["1,000", "$5", "1e3", "NaN", ".", "1.2.3", "999999999999999.99995", "9" * 60],
    ),
    "money": (
        rules.MONEY,
        {
            "$1,234.50": Decimal("1234.5"),
            "-$5": Decimal(-5),
            "£-5": Decimal(-5),
            ",€,5,": Decimal(5),
            "-922337203685477.58074": Decimal("-922337203685477.5807"),
        },
        [
            "n/a",
            "(5)",
            "5 USD",
            "5$",
            "1e3",
            "$",
            "$$5",
            "-$-5",
            "$ 5",
            "-922337203685477.5808",
        ],
    ),
    "date": (
        rules.DATE,
        {
            "2024-04-10T23:45:00-07:00": APRIL_10,
            "4/10/2024 0:00": APRIL_10,
            "04/10/2024": APRIL_10,
            " 20240410 23:59:59.123456789Z ": APRIL_10,
            "0001-01-01": date(1, 1, 1),
            "1582-10-10": date(1582, 10, 10),
            "12/31/9999": date(9999, 12, 31),
        },
        [
            *[
                "2/30/2024",
                "2023-02-29",
                "13/1/2024",
                "0000-01-01",
                "2024-04",
                "2024-4-10",
            ],
            *[
                "2024-04-10 soon",
                "2024-04-10 24:00",
                "2024-04-10T",
                "2024-04-10\n",
                "4/10/24",
            ],
            *[
                "2024-04-10 9:00+99:99",
                "2024-04-10 9:00-24:00",
                "2024-04-10 9:00+01:60",
            ],
        ],
    ),
}

_VALUE_FRAGMENTS = st.sampled_from(
    [*"0123456789" * 3, *"+-.,$€/:() TZ\n", "2024", "02", "29", "yes"]
)
_VALUE_LIKE_STRINGS = st.lists(_VALUE_FRAGMENTS, max_size=12).map("".join)
_DATE_LIKE_STRINGS = st.from_regex(
    r"([0-9]{4}-?[01]?[0-9]-?[0-3][0-9]|[01]?[0-9]/[0-3]?[0-9]/[0-9]{4})"
    r"([ T][0-2]?[0-9]:[0-6][0-9](:[0-6][0-9](\.[0-9]?)?)?(Z|-07:00)?)?",
    fullmatch=True,
)


def apply_rules(spark, texts, *rules_to_apply):
    raw_df = create_literal_df(spark, ({"raw": text} for text in texts), "raw string")
    parsed_df = raw_df.selectExpr("raw", *(rule.read("raw") for rule in rules_to_apply))
    return {raw: values for raw, *values in parsed_df.collect()}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_rule_parses_valid_input_and_returns_null_otherwise(
    spark, configure, name, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    rule, valid_cases, invalid_inputs = CASES[name]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None, "", "   "])
    assert apply_rules(spark, expected, rule) == {
        raw: [value] for raw, value in expected.items()
    }


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_VALUE_LIKE_STRINGS | _DATE_LIKE_STRINGS, min_size=100, max_size=200))
def test_rules_match_row_model(spark, texts):
    all_rules = [rule for rule, _, _ in CASES.values()]
    expected = {text: [parse_value(rule, text) for rule in all_rules] for text in texts}
    assert apply_rules(spark, texts, *all_rules) == expected


def test_registered_sql_functions_work_in_projections_filters_and_joins(spark):
    register_sql_functions(spark)
    rows = spark.sql(
        """SELECT fold_text(name), yes_no_flag('no'), parse_date('20240410'),
                  parse_decimal('1.5'), parse_money('$2')
           FROM VALUES ('Pat (7)', 'x'), ('Sam (8)', ' '), ('nobody', 'x') AS a (name, note)
           JOIN VALUES (' 7 '), ('8') AS b (id) ON employee_id(name) = clean_blank(id)
           WHERE clean_blank(note) IS NOT NULL"""
    ).collect()
    assert rows == [("PAT (7)", 0, APRIL_10, Decimal("1.5"), 2)]


def test_sql_literals_round_trip(spark):
    values = ["it's", "back\\slash\\", "${spark.master}", 2**40, APRIL_10]
    values.append(datetime(2024, 3, 10, 2, 30, 0, 1))
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_time_functions_ignore_daylight_saving(spark):
    start = datetime(1900, 1, 1)
    end = datetime(2024, 3, 10, 2, 30, 0, 1)
    result_df = spark.range(1).selectExpr(
        micros_between(literal(start), literal(end)), hour_start(literal(end))
    )
    assert result_df.first() == (
        (end - start) // datetime.resolution,
        datetime(2024, 3, 10, 2),
    )
