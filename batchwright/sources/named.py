"""A warehouse identified by two database names in the Spark catalog.

Staging and the source registry are read-only and accessed by name, regardless of format. Each
target table is replaced by a view of the same name, and every commit repoints these views to the
folders it published. SQL users therefore see commits automatically and never see uncommitted
data. The session's own catalog is used; no server is involved.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from batchwright.functions.sql_text import quote_identifier, literal
from batchwright.plans.feed import Feed
from batchwright.plans.tables import (
    CONTROL,
    EXECUTION_LOG,
    LINEAGE_COLUMNS,
    SOURCE_REGISTRY,
    Table,
)
from batchwright.sources.folders import Folder
from batchwright.sources.tables import (
    NAMED_TABLE_PREFIX,
    EVENT_FOLDERS,
    Tables,
    to_glob_patterns,
    get_partition_value,
)
from batchwright.sources.warehouse import Warehouse, is_warehouse

# A table replaced by a view is renamed with this suffix and otherwise left unchanged.
ADOPTED_SUFFIX = "_adopted"

_ROOT = "_batchwright"


class TableValidationError(Exception):
    """A catalog table is missing, or its columns do not match the feed's schema."""


class NamedWarehouse(Warehouse):
    """A feed's tables, with the extract in ``staging_database`` and all others in ``database``.

    Raises ``TableValidationError`` before any write if validation fails. Output is stored in a
    subfolder of ``database``. Opening also refreshes views left one commit behind by a killed run.
    """

    def __init__(
        self, spark: SparkSession, feed: Feed, staging_database: str, database: str
    ):
        self._database = database
        self._viewed = [
            *(c.table for c in feed.categories),
            feed.fact,
            EXECUTION_LOG,
            CONTROL,
        ]
        sources = {feed.extract: quote_identifier(staging_database, feed.extract_name)}
        sources |= {table: self._source_of(spark, table) for table in self._viewed}
        sources[SOURCE_REGISTRY] = quote_identifier(database, SOURCE_REGISTRY.name)
        _check_columns(spark, sources, self._viewed)

        database_uri = spark.catalog.getDatabase(quote_identifier(database)).locationUri
        root = f"{Folder.of_uri(spark, database_uri).path}/{_ROOT}"
        if not is_warehouse(spark, root):
            table_refs = {
                table.name: [NAMED_TABLE_PREFIX + name]
                for table, name in sources.items()
            }
            table_refs |= {
                table.name: [NAMED_TABLE_PREFIX + self._adopted_name(table)]
                for table in self._viewed
            }
            Warehouse.create(spark, root, Tables(spark, table_refs))
        super().__init__(spark, root)
        if NAMED_TABLE_PREFIX + sources[feed.extract] not in self.folders_of(
            feed.extract
        ):
            raise TableValidationError(
                f"{database} is not loaded from {sources[feed.extract]}"
            )
        for table in self._viewed:
            if (name := sources[table]) != self._adopted_name(table):
                object_type = (
                    "VIEW"
                    if spark.catalog.getTable(name).tableType == "VIEW"
                    else "TABLE"
                )
                spark.sql(
                    f"ALTER {object_type} {name} RENAME TO {self._adopted_name(table)}"
                )
            register_view(self, table, database)

    def publish(
        self,
        owner: str,
        changed: Mapping[str, Sequence[str]],
        markers: Mapping[str, Any],
    ) -> None:
        """Commit and refresh views, the control view last so any batch it lists is queryable."""
        super().publish(owner, changed, markers)
        for table in self._viewed:
            if table.name in changed or table is CONTROL:
                register_view(self, table, self._database)

    def _adopted_name(self, table: Table) -> str:
        return quote_identifier(self._database, table.name + ADOPTED_SUFFIX)

    def _source_of(self, spark: SparkSession, table: Table) -> str:
        adopted_name = self._adopted_name(table)
        is_adopted = spark.catalog.tableExists(adopted_name)
        return (
            adopted_name if is_adopted else quote_identifier(self._database, table.name)
        )


def register_view(tables: Tables, table: Table, database: str) -> None:
    """Expose a table's current snapshot as a view of the same name, without copying data."""
    name = quote_identifier(database, table.name)
    query = _select(tables, table)
    # ALTER VIEW is a single catalog operation, whereas replacing would briefly drop the view.
    command = "ALTER" if tables.spark.catalog.tableExists(name) else "CREATE"
    tables.spark.sql(f"{command} VIEW {name} AS {query}")


def _check_columns(
    spark: SparkSession, table_names: Mapping[Table, str], target_tables: list[Table]
) -> None:
    errors = []
    for table, name in table_names.items():
        if not spark.catalog.tableExists(name):
            errors.append(f"{name} does not exist")
            continue
        actual = {column.lower() for column in spark.table(name).columns}
        if missing := [
            column
            for column in _get_view_columns(table)
            if column.lower() not in actual
        ]:
            errors.append(f"{name} lacks {', '.join(missing)}")
        if table in target_tables and (
            unexpected := actual - {c.lower() for c in table.columns}
        ):
            errors.append(f"{name} would lose {', '.join(sorted(unexpected))}")
    if errors:
        raise TableValidationError("; ".join(errors))


def _get_view_columns(table: Table) -> dict[str, str]:
    return {
        column: dtype
        for column, dtype in table.columns.items()
        if column not in LINEAGE_COLUMNS
    }


def _select(tables: Tables, table: Table) -> str:
    """Build SQL equivalent to ``Tables.read``, using globs so no session caches file listings."""
    query = _build_select_sql(table, tables.folders_of(table))
    if table is CONTROL:
        feed_control_query = _build_select_sql(*tables.control_of_feeds())
        return f"""WITH written AS ({feed_control_query})
                   SELECT * FROM ({query}) ANTI JOIN written USING (target_tbl_name, src_tbl_name)
                   UNION ALL SELECT * FROM written"""
    if table is EXECUTION_LOG:
        event_expr = f"inline(array(from_json(value, {literal(table.ddl)}, map('mode', 'FAILFAST'))))"
        for folder in tables.folders.get(EVENT_FOLDERS, ()):
            query += f" UNION ALL SELECT {event_expr} FROM {quote_identifier('text', folder + '/*')}"
    return query


def _build_select_sql(table: Table, folders: Sequence[str]) -> str:
    def build_select(source: str, overrides: Mapping[str, str]) -> str:
        columns = (
            f"CAST({overrides.get(c, c)} AS {t}) AS {c}"
            for c, t in _get_view_columns(table).items()
        )
        return f"SELECT {', '.join(columns)} FROM {source}"

    def build_scans(paths: Sequence[str], overrides: Mapping[str, str]) -> list[str]:
        return [
            build_select(quote_identifier("parquet", pattern), overrides)
            for pattern in to_glob_patterns(paths)
        ]

    table_refs = [entry for entry in folders if entry.startswith(NAMED_TABLE_PREFIX)]
    partitions = [folder for folder in folders if get_partition_value(table, folder)]
    partition_expr = "regexp_extract(_metadata.file_path, '=([^/=]+)/[^/]+$')"
    queries = [
        *(
            build_select(entry.removeprefix(NAMED_TABLE_PREFIX), {})
            for entry in table_refs
        ),
        *build_scans(
            [folder for folder in folders if folder not in {*table_refs, *partitions}],
            {},
        ),
        *build_scans(partitions, {table.partitioned_by: partition_expr}),
    ]
    return " UNION ALL ".join(queries) or build_select(
        "range(0)", dict.fromkeys(table.columns, "NULL")
    )
