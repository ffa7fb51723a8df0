"""Key lookups on the staging table that avoid a full scan.

Each row's match key is stored at ingestion, and Parquet keeps a dictionary or Bloom filter for it
in every row group. Small key sets are pushed down to the scan, which skips row groups that cannot
match. Adopted files lack this column and are scanned in full.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import is_in
from batchwright.operators.joins import Sized, join_dimension
from batchwright.plans.tables import Table
from batchwright.sources.tables import Tables, get_partition_value

# Above this many keys, nearly every row group has a match or a false positive.
MAX_IN_LIST_KEYS = 1000


def build_in_predicate(keys_df: DataFrame) -> str | None:
    """Build a pushdown IN predicate from one key column, or None if there are too many keys."""
    keys = [key for (key,) in keys_df.dropna().take(MAX_IN_LIST_KEYS + 1)]
    return is_in(*keys_df.columns, keys) if len(keys) <= MAX_IN_LIST_KEYS else None


def read_rows_by_keys(
    tables: Tables, table: Table, folders: Sequence[str], keys: Sized
) -> DataFrame:
    """Read rows in ``folders`` matching the distinct ``keys``, including the search key column."""
    key, key_expr = table.search_key
    landed_folders = [
        folder for folder in folders if get_partition_value(table, folder)
    ]
    keyed_df = tables.scan(table.as_stored, landed_folders)
    unkeyed_dfs = [
        tables.scan(
            table, [folder for folder in folders if folder not in landed_folders]
        ),
        keyed_df.filter(f"{key} IS NULL").drop(key),
    ]
    dfs = [
        keyed_df,
        *(df.selectExpr("*", f"{key_expr} AS {key}") for df in unkeyed_dfs),
    ]
    df = reduce(DataFrame.union, dfs)
    if predicate := build_in_predicate(keys.rows):
        return df.filter(predicate)
    return join_dimension(df.filter(f"{key} IS NOT NULL"), keys, [key], "inner")
