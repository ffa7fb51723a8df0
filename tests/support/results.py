"""Helpers for comparing query results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.selectExpr(*columns).collect()))


def run_in_duckdb(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement with each Parquet table in ``data_dir`` registered as a view by name."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats approximately."""
    actual, expected = sorted(map(_split_exact_and_floats, actual)), sorted(
        map(_split_exact_and_floats, expected)
    )
    actual_counts, expected_counts = (
        Counter(exact for exact, _ in rows) for rows in (actual, expected)
    )
    missing = list((expected_counts - actual_counts).elements())
    extra = list((actual_counts - expected_counts).elements())
    if missing or extra:
        pytest.fail(
            f"{len(missing)} rows missing, such as {missing[:2]}\n"
            f"{len(extra)} rows too many, such as {extra[:2]}"
        )
    for (exact, floats), (_, expected_floats) in zip(actual, expected, strict=True):
        assert not floats or floats == pytest.approx(
            expected_floats, rel=1e-9, abs=1e-12
        ), exact


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same rows and schema (column names, order and types)."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _split_exact_and_floats(row: Mapping) -> tuple[str, list[float]]:
    fields = sorted(row.items())
    exact = {
        name: "float" if isinstance(value, float) else value for name, value in fields
    }
    return repr(exact), [value for _, value in fields if isinstance(value, float)]
