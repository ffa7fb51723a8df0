"""Table schema definitions, and the tables shared by all feeds in a warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. ``columns`` maps each column, in order, to its Spark SQL type.

    Tables with the same ``owner`` can be committed together. By default, a table is its own owner.
    ``search_key`` is the name and SQL expression of a derived string column that is stored with a
    Bloom filter and used only for row lookups.
    """

    name: str
    columns: Mapping[str, str]
    partitioned_by: str | None = None
    owner: str | None = None
    search_key: tuple[str, str] | None = None

    @classmethod
    def like(
        cls, df: DataFrame, name: str, partitioned_by: str | None = None
    ) -> "Table":
        """Define a table for a job's output, using the schema of ``df``."""
        return cls(name, dict(df.dtypes), partitioned_by)

    @property
    def as_stored(self) -> "Table":
        """This table with its search key appended as the last column."""
        return replace(self, columns={**self.columns, self.search_key[0]: "string"})

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def control_name(self) -> str:
        """This table's name in the control table and the execution log."""
        return self.name.upper()


AUDIT_COLUMNS = {
    "etl_create_datetm": "timestamp_ntz",
    "etl_create_emp_login_name": "string",
    "etl_update_datetm": "timestamp_ntz",
    "etl_update_emp_login_name": "string",
}

# The batches that inserted and last changed a fact row; null for rows written by other tools.
LINEAGE_COLUMNS = {"first_batch": "date", "last_change_batch": "date"}

SOURCE_REGISTRY = Table(
    "src_sys_registry",
    {
        "src_sys_id": "bigint",
        "sub_src_sys_id": "bigint",
        "src_sys_name": "string",
        "sub_src_sys_name": "string",
    },
)

# The registry in normalized form: valid id pairs, system names and subsystem names.
REGISTRY_PARTS = (
    Table("src_sys_pair", {"src_sys_id": "bigint", "sub_src_sys_id": "bigint"}),
    Table("src_sys", {"src_sys_id": "bigint", "src_sys_name": "string"}),
    Table("sub_src_sys", {"sub_src_sys_id": "bigint", "sub_src_sys_name": "string"}),
)

CONTROL = Table(
    "etl_control",
    {
        "target_tbl_name": "string",
        "src_tbl_name": "string",
        "src_file_date": "date",
        "target_tbl_load_datetm": "timestamp_ntz",
        "src_tbl_load_datetm": "timestamp_ntz",
        "src_tbl_rec_cnt": "bigint",
        "reprocess_flag": "smallint",
        "etl_update_datetm": "timestamp_ntz",
        "etl_update_emp_login_name": "string",
    },
)

EXECUTION_LOG = Table(
    "etl_execution_log",
    {
        "log_id": "bigint",
        "task_name": "string",
        "src_file_date": "date",
        "event_name": "string",
        "event_step": "string",
        "message": "string",
        "event_time": "timestamp_ntz",
        "records_affected": "bigint",
        "records_inserted": "bigint",
        "records_updated": "bigint",
    },
)


def control_table_for(owner: str) -> Table:
    """Return the control table for one feed, partitioned by target table."""
    return Table(
        f"{CONTROL.name}_of_{owner}", CONTROL.columns, "target_tbl_name", owner
    )
