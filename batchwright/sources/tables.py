"""Read tables using their declared schemas."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from batchwright.plans.tables import CONTROL, EXECUTION_LOG, Table, control_table_for
from batchwright.sources.inline import create_literal_df

# Each write goes to a folder named with this prefix and a unique id. Spark treats it as a partition
# column, so partition folders from any number of writes can be read and pruned in one scan.
WRITE_FOLDER_PREFIX = "write_id="

# Key in the table-to-folders mapping that lists the folders of JSON Lines log events.
EVENT_FOLDERS = "etl_execution_log_events"

# Marks an entry in a table's folder list as a Spark catalog table or view instead of a path.
NAMED_TABLE_PREFIX = "table:"


class Tables:
    """A set of tables, each backed by a list of Parquet folders. Schemas are never inferred."""

    def __init__(self, spark: SparkSession, folders: Mapping[str, Sequence[str]]):
        self.spark = spark
        self.folders = folders

    def folders_of(self, table: Table) -> Sequence[str]:
        if table.name not in self.folders:
            raise FileNotFoundError(
                f"no table {table.name} among {sorted(self.folders)}"
            )
        return self.folders[table.name]

    def read(self, table: Table) -> DataFrame:
        """Read a table. The control table and execution log include the rows from every feed."""
        df = self.scan(table, self.folders_of(table))
        if table is CONTROL:
            return self._with_control_of_feeds(df)
        if table is EXECUTION_LOG and (
            event_folders := self.folders.get(EVENT_FOLDERS)
        ):
            reader = self.spark.read.schema(table.ddl).option(
                "recursiveFileLookup", True
            )
            return df.union(reader.json(list(event_folders), mode="FAILFAST"))
        return df

    def read_together(self, tables: Sequence[Table]) -> DataFrame:
        """Read several unpartitioned tables in one scan, filling missing columns with nulls."""
        columns = {
            column: dtype for table in tables for column, dtype in table.columns.items()
        }
        folders = [folder for table in tables for folder in self.folders_of(table)]
        return self.scan(Table("combined", columns), folders)

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given folders using the table's schema. Supports partition pruning."""
        catalog_refs = [
            entry for entry in folders if entry.startswith(NAMED_TABLE_PREFIX)
        ]
        scans = [
            self.spark.read.schema(table.ddl).options(**options).parquet(*paths)
            for options, paths in plan_scans(
                table, [f for f in folders if f not in catalog_refs]
            )
        ]
        scans += [
            self._scan_named(table, ref.removeprefix(NAMED_TABLE_PREFIX))
            for ref in catalog_refs
        ]
        if not scans:
            return create_literal_df(self.spark, [], table.ddl).limit(0)
        if len(scans) == 1 and not table.partitioned_by:
            return scans[0]
        return reduce(
            DataFrame.union, (scan.selectExpr(*table.columns) for scan in scans)
        )

    def control_of_feeds(self) -> tuple[Table, list[str]]:
        """Return the shared table definition and the folders of all per-feed control tables."""
        control_table = control_table_for("")
        table_names = (
            name for name in self.folders if name.startswith(control_table.name)
        )
        return control_table, [
            folder for name in table_names for folder in self.folders[name]
        ]

    def _scan_named(self, table: Table, name: str) -> DataFrame:
        """Read a catalog table, cast to the declared schema. As with files, missing columns are null."""
        df = self.spark.table(name)
        source_columns = {column.lower() for column in df.columns}
        return df.selectExpr(
            *(
                f"CAST({column if column.lower() in source_columns else 'NULL'} AS {dtype}) AS {column}"
                for column, dtype in table.columns.items()
            )
        )

    def _with_control_of_feeds(self, adopted_df: DataFrame) -> DataFrame:
        """Merge in per-feed control rows, which replace a target's adopted rows on its first load."""
        control_table, folders = self.control_of_feeds()
        if not folders:
            return adopted_df
        feed_df = self.scan(control_table, folders)
        return adopted_df.join(
            feed_df, ["target_tbl_name", "src_tbl_name"], "anti"
        ).union(feed_df)


def get_partition_value(table: Table, folder: str) -> str | None:
    """Return the partition value in a folder's name, or None if it is not a partition folder."""
    column, _, value = folder.rpartition("/")[2].partition("=")
    return value if column == table.partitioned_by else None


def prune_folders_by_date(
    table: Table, folders: Sequence[str], dates: Sequence[date]
) -> list[str]:
    """Return the folders that may contain rows for the given dates."""
    partition_values = {None, *(day.isoformat() for day in dates)}
    return [
        folder
        for folder in folders
        if get_partition_value(table, folder) in partition_values
    ]


def to_glob_patterns(folders: Sequence[str]) -> list[str]:
    """Build one glob per warehouse table path, for APIs that do not accept a list of paths."""
    adopted_folders = []
    paths_by_base = defaultdict(list)
    for folder in folders:
        if base := folder.rpartition(f"/{WRITE_FOLDER_PREFIX}")[0]:
            paths_by_base[base].append(folder.removeprefix(f"{base}/"))
        else:
            adopted_folders.append(folder)
    return [
        *adopted_folders,
        *(f"{base}/{{{','.join(paths)}}}" for base, paths in paths_by_base.items()),
    ]


def plan_scans(
    table: Table, folders: Sequence[str]
) -> list[tuple[dict[str, str], list[str]]]:
    """Return the reader options and paths for each scan, grouped by base path to minimize scans."""
    paths_by_base = defaultdict(list)
    for folder in folders:
        base = (
            folder.rpartition(f"/{WRITE_FOLDER_PREFIX}")[0]
            if get_partition_value(table, folder)
            else None
        )
        paths_by_base[base].append(folder)
    return [
        ({"basePath": base} if base else {}, paths)
        for base, paths in paths_by_base.items()
    ]
