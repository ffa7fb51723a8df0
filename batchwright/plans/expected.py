"""DuckDB reference SQL for validating query results against a second engine.

Each query's reference SQL is in ``sql/<query name>.sql`` in its package. It favors clarity over
speed and refers to tables by name. A ``-- uses: a, b`` line lists the shared CTEs in
``plans/sql`` that the file depends on.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def expected_sql(query: Callable[..., object]) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := files(package) / "sql" / f"{query.__name__}.sql").is_file()
    ):
        return None
    return with_definitions(sql_file.read_text(encoding="utf-8"))


def with_definitions(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return the shared CTEs that ``statement`` transitively depends on, in dependency order."""
    dependencies: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in names.split(", "):
            sql = (files(__package__) / "sql" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
