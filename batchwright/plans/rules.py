"""Parse rules for the text columns of an extract."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from batchwright.functions import parsing
from batchwright.functions.text import (
    clean,
    employee_id,
    fit_width,
    fixed_code,
    yes_no_flag,
)


@dataclass(frozen=True)
class ParseRule:
    """Defines how text is parsed to ``data_type``. Blank text always becomes null.

    Non-blank text that a ``strict`` rule parses to null is a *bad value*. A rule with a ``width``
    silently truncates longer text.
    """

    kind: str
    data_type: str
    read: Callable[[str], str]
    strict: bool = False
    width: int | None = None


def text(width: int) -> ParseRule:
    return ParseRule("text", "string", partial(fit_width, width=width), width=width)


def code(width: int) -> ParseRule:
    return ParseRule("code", "string", partial(fixed_code, width=width), width=width)


def integer(data_type: str) -> ParseRule:
    parse = partial(parsing.parse_integer, data_type=data_type)
    return ParseRule("integer", data_type, parse, strict=True)


def day_first_where(condition: str = "true") -> ParseRule:
    """Like ``DATE``, but parse d/M/yyyy instead of M/d/yyyy in rows matching ``condition``."""

    def parse(value: str) -> str:
        return parsing.parse_date(
            f"IF({condition}, {parsing.swap_day_and_month(value)}, {value})"
        )

    return ParseRule("date", "date", parse, strict=True)


DATE = ParseRule("date", "date", parsing.parse_date, strict=True)
DECIMAL = ParseRule("decimal", parsing.AMOUNT_TYPE, parsing.parse_decimal, strict=True)
MONEY = ParseRule("money", parsing.AMOUNT_TYPE, parsing.parse_money)
FLAG = ParseRule("flag", "smallint", yes_no_flag)
EMPLOYEE = ParseRule("employee", "string", employee_id)
CATEGORY = ParseRule("category", "string", clean)
