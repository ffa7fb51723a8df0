"""SQL expressions for comparing values and rows."""

from collections.abc import Mapping

# Defaults that replace null, by data type. Unlisted types are numeric.
PLACEHOLDER_DATE = "DATE '1900-01-01'"
_DEFAULTS = {"string": "''", "date": PLACEHOLDER_DATE}


def coalesce_to_default(value: str, data_type: str) -> str:
    """Replace null with '', 1900-01-01 or 0, preserving the data type."""
    default = _DEFAULTS.get(data_type, f"CAST(0 AS {data_type})")
    return f"coalesce({value}, {default})"


def nullify_placeholder_date(value: str) -> str:
    """Convert the 1900-01-01 placeholder back to null."""
    return f"nullif({value}, {PLACEHOLDER_DATE})"


def value_differs(
    left: str, right: str, data_type: str, null_safe: bool = False
) -> str:
    """Test whether two values differ, ignoring case and surrounding spaces in strings.

    Null equals its type's default, or only null if ``null_safe`` is set. The result is never null.
    """

    def normalize(value: str) -> str:
        if data_type == "string":
            value = f"upper(trim({value}))"
        return value if null_safe else coalesce_to_default(value, data_type)

    is_equal = f"{normalize(left)} <=> {normalize(right)}"
    if data_type == "string":
        # Fast path: most strings are byte-identical and need no normalization.
        is_equal = f"{left} <=> {right} OR {is_equal}"
    return f"NOT ({is_equal})"


def row_differs(
    column_types: Mapping[str, str], other_prefix: str, null_safe: bool = False
) -> str:
    """Test whether any column in ``column_types`` differs from ``other_prefix + column``."""
    predicates = (
        value_differs(column, other_prefix + column, data_type, null_safe)
        for column, data_type in column_types.items()
    )
    return f"({' OR '.join(predicates)})"
