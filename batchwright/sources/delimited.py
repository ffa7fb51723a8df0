"""Ingestion of delimited extract files into the staging table."""

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.sql_text import is_in
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.plans.tables import Table
from batchwright.sources.folders import Folder
from batchwright.sources.landing import stage_rows
from batchwright.sources.scratch import Scratch
from batchwright.sources.split_records import split_records
from batchwright.sources.tables import get_partition_value
from batchwright.sources.warehouse import Warehouse

# File format: comma-separated UTF-8 with a header, and quotes escaped by doubling within quoted
# fields. Leading and trailing whitespace is preserved. Only empty fields are null. lineSep is set
# explicitly because auto-detection also normalizes line breaks within fields.
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Files larger than this are split across multiple tasks.
WHOLE_FILE_BYTES = 256 * 1024 * 1024

_STRICT_READ_OPTIONS = {
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
}


def read_delimited(
    spark: SparkSession, table: Table, paths: Sequence[str], **layout: str
) -> DataFrame:
    """Read delimited files with a table's schema; ``layout`` overrides ``CSV_FORMAT`` options.

    A header mismatch or a malformed record fails the read. Fields may span multiple lines, so
    each file is read by a single task.
    """
    return (
        spark.read.schema(table.ddl)
        .options(**CSV_FORMAT | layout | _STRICT_READ_OPTIONS)
        .csv(list(paths))
    )


def read_delimited_in_splits(
    spark: SparkSession,
    table: Table,
    paths: Sequence[str],
    scratch: Scratch,
    **layout: str,
) -> DataFrame:
    """Read the same rows as ``read_delimited``, splitting each file across multiple tasks."""
    options = CSV_FORMAT | layout | _STRICT_READ_OPTIONS
    line_sep = options["lineSep"]
    delimiter = options.get("sep", ",")
    records_df = split_records(spark, paths, line_sep, delimiter, scratch)
    header_matches = (
        F.lower(F.replace("record", F.lit('"')))
        == delimiter.join(table.columns).lower()
    )
    header_error = F.raise_error(
        F.concat(F.lit(f"not the header of {table.name}: "), "record")
    )
    data_df = records_df.filter(
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    return data_df.select(F.inline(F.array(F.from_csv("record", table.ddl, options))))


def land_files(
    warehouse: Warehouse,
    feed: Feed,
    inbox: str,
    dates: Sequence[date] | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    **layout: str,
) -> list[date]:
    """Stage the files for ``dates`` (default: all in the inbox) and return the sorted dates.

    Each date is read from the inbox folders whose names end in that date (yyyy-MM-dd). Only those
    dates are overwritten in staging. Nothing is committed if a file is invalid or a date has no
    rows. If any file exceeds ``whole_file_bytes``, all files are read in splits, provided that
    ``layout`` sets no options other than lineSep and sep.
    """
    spark = warehouse.spark
    folder = Folder(spark, inbox)
    date_by_path = {
        f"{folder.path}/{name}": date.fromisoformat(match.group())
        for name in folder.names()
        if (match := re.search(r"\d{4}-\d\d-\d\d$", name))
    }
    dates = sorted(set(date_by_path.values() if dates is None else dates))

    def require_all_dates(found_dates: Iterable[object], resource: str) -> None:
        if missing := sorted(set(map(str, dates)) - set(map(str, found_dates))):
            raise FileNotFoundError(
                f"{folder.path} has no {resource} for {', '.join(missing)}"
            )

    require_all_dates(date_by_path.values(), "folder")
    if dates:
        paths = [
            path for path, batch_date in date_by_path.items() if batch_date in dates
        ]
        transaction = warehouse.transaction().drop_dates(feed.extract, dates)
        with Scratch(spark, "lines") as scratch:
            if (
                set(layout) <= {"lineSep", "sep"}
                and _max_file_size(spark, paths) > whole_file_bytes
            ):
                df = read_delimited_in_splits(
                    spark, feed.extract, paths, scratch, **layout
                )
            else:
                df = read_delimited(spark, feed.extract, paths, **layout)
            stage_rows(transaction, feed, _validate_rows(df, dates))
        staged_folders = transaction.folders_of(feed.extract)
        require_all_dates(
            (get_partition_value(feed.extract, path) for path in staged_folders), "rows"
        )
        transaction.commit()
    return dates


def _max_file_size(spark: SparkSession, paths: Sequence[str]) -> int:
    """Return the largest file size in bytes from the file listing, without reading contents."""
    return (
        spark.read.format("binaryFile")
        .load(list(paths))
        .agg(F.max("length"))
        .first()[0]
        or 0
    )


def _validate_rows(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add a check that fails on null ordering columns or a batch date outside ``dates``."""
    is_valid = (
        f"row_id IS NOT NULL AND loaded_at IS NOT NULL AND {is_in(BATCH_DATE, dates)}"
    )
    error_expr = (
        "raise_error('a row lacks its id or arrival time, or belongs to another date')"
    )
    return df.selectExpr(
        f"IF({is_valid}, row_id, {error_expr}) AS row_id", "* EXCEPT (row_id)"
    )
