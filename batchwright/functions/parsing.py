"""SQL expressions for parsing strings into dates and numbers.

Spark's casts are too permissive (``2024-04``, ``2024-04-10 soon``, ``1e3``), so each parser
validates the format first. Invalid input returns null regardless of the session's ANSI mode or
time zone; the caller decides whether that is an error.
"""

AMOUNT_TYPE = "decimal(19,4)"

# Currency symbols allowed before a monetary amount, and the amount's maximum absolute value.
CURRENCY_SIGNS = "$€£¥"
MAX_MONEY = "922337203685477.5807"

# Patterns for the three supported date formats and their optional time suffix.
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_COMPACT_DATE = rf"({_YEAR})(\d\d)(\d\d)"
_MONTH_FIRST_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"
_ZONE = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"
_TIME = rf"(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?{_ZONE})?"

_INTEGER = r"[+-]?\d+"
_UNSIGNED = r"(?:\d+(?:\.\d*)?|\.\d+)"
_MONEY = rf"(?:[+-][{CURRENCY_SIGNS}]?|[{CURRENCY_SIGNS}][+-]?)?{_UNSIGNED}"


def parse_date(text: str) -> str:
    """Parse a valid yyyy-MM-dd, yyyyMMdd or M/d/yyyy date, discarding an optional time suffix."""
    trimmed = f"trim({text})"
    iso_date = f"""CASE
        WHEN {_matches_pattern(trimmed, _ISO_DATE + _TIME)} THEN left({trimmed}, 10)
        WHEN {_matches_pattern(trimmed, _COMPACT_DATE + _TIME)}
            THEN regexp_replace({trimmed}, r'{_COMPACT_DATE}.*', '$1-$2-$3')
        WHEN {_matches_pattern(trimmed, _MONTH_FIRST_DATE + _TIME)}
            THEN regexp_replace({trimmed}, r'{_MONTH_FIRST_DATE}.*', '$3-$1-$2') END"""
    return f"try_cast({iso_date} AS date)"


def swap_day_and_month(text: str) -> str:
    """Rewrite a numeric a/b/ prefix as b/a/, allowing leading spaces. Other text is unchanged."""
    return rf"regexp_replace({text}, r'^( *)(\d\d?)/(\d\d?)/', '$1$3/$2/')"


def parse_integer(text: str, data_type: str) -> str:
    """Parse an optionally signed integer within the range of ``data_type``."""
    trimmed = f"trim({text})"
    return f"IF({_matches_pattern(trimmed, _INTEGER)}, try_cast({trimmed} AS {data_type}), NULL)"


def parse_decimal(text: str) -> str:
    """Parse an optionally signed decimal with no exponent, rounding half away from zero."""
    trimmed = f"trim({text})"
    is_decimal = _matches_pattern(trimmed, f"[+-]?{_UNSIGNED}")
    return f"IF({is_decimal}, try_cast({trimmed} AS {AMOUNT_TYPE}), NULL)"


def parse_money(text: str) -> str:
    """Parse a decimal, allowing commas anywhere and one currency symbol next to the sign."""
    is_money = _matches_pattern(f"replace(trim({text}), ',', '')", _MONEY)
    amount = (
        f"try_cast(regexp_replace({text}, '[ ,{CURRENCY_SIGNS}]', '') AS {AMOUNT_TYPE})"
    )
    return f"IF({is_money} AND abs({amount}) <= {MAX_MONEY}, {amount}, NULL)"


def _matches_pattern(text: str, pattern: str) -> str:
    # Anchor with \z because $ also matches before a trailing newline.
    return rf"{text} RLIKE r'^{pattern}\z'"
