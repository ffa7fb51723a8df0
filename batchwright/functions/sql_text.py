"""Helpers for building Spark SQL fragments from Python values and lists."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

Value = str | int | date | datetime


def literal(value: Value) -> str:
    """Format a value as a SQL literal of the matching type. Datetimes become TIMESTAMP_NTZ."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return f"{value}L"
    # The brace is escaped because Spark would substitute ${name} even within quotes.
    escaped = re.sub(r"[\\'{]", r"\\\g<0>", value)
    return f"'{escaped}'"


def quote_identifier(*parts: str) -> str:
    """Quote a multipart identifier, such as a database-qualified table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an IN predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(literal, values))
    return f"{expression} IN ({literals})" if literals else "false"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Concatenate the names whose condition is true, sorted and comma-separated; null if none."""
    names = (
        f"IF({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    joined = f"concat_ws({', '.join([literal(','), *names])})"
    return f"nullif({isolate_codegen(joined)}, '')"


def stack(columns: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a ``stack`` expression that unpivots each input row into one row per given tuple."""
    rows = list(rows)
    values = ", ".join(value for row in rows for value in row)
    return f"stack({len(rows)}, {values}) AS ({', '.join(columns)})"


def isolate_codegen(expression: str) -> str:
    """Wrap an expression in a no-op that excludes its operator from whole-stage codegen.

    Use it on one item of a large select list or filter. Spark fuses adjacent operators into one
    Java method, which the JVM will not JIT-compile above 8 KB. An operator containing a lambda is
    split into short methods instead, which is three times as fast for forty parsed columns. No
    session configuration is required.
    """
    return f"IF(exists(array(true), always -> always), {expression}, NULL)"
