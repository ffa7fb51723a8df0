"""Parallel record splitting for large delimited files with quoted fields.

A task that starts mid-file cannot tell whether a line break ends a record or is inside a quoted
field, since that depends on the parity of the preceding quotes. Tasks therefore split the file into
physical lines and record each line's quote parity in bitmasks, one row per 64 lines. A running sum
over the bitmasks then assigns each line to its record.
Only lines of multiline records are grouped. The others need no shuffle, as long as the metadata
for multiline records is small enough to broadcast.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from batchwright.functions.sql_text import literal
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.operators.ordered import group_sum, with_running_aggregates, sum_before
from batchwright.sources.scratch import Scratch

# Groups of up to 64 consecutive lines, so that one bit per line fits in a bigint.
_LINE_GROUP_KEYS = ["file", "start", "stretch"]


def split_records(
    spark: SparkSession,
    paths: Sequence[str],
    line_sep: str,
    delimiter: str,
    scratch: Scratch,
) -> DataFrame:
    """Split UTF-8 files into ``record`` strings, flagging each file's first with ``is_header``.

    Quotes may only enclose whole fields and are escaped by doubling. The read fails on an unclosed
    quote, or on a quote inside an unquoted field that would cause lines to be merged.
    """
    lines_df = scratch.store(
        spark.read.text(list(paths), lineSep=line_sep).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS line",
            "value",
            """bigint(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS toggles""",
        )
    ).selectExpr("*", "shiftright(line, 6) AS stretch", "int(line & 63) AS place")

    bitmasks_df = aggregate(
        lines_df, _LINE_GROUP_KEYS, odd="bit_or(toggles << place)", first="min(line)"
    )
    line_groups_df = with_running_aggregates(
        scratch.store(bitmasks_df),
        ["file"],
        ["start", "stretch"],
        scratch=scratch,
        earlier=sum_before("1"),
        toggled=sum_before("bit_count(odd)"),
        in_all=group_sum("bit_count(odd)"),
    )
    quote_error = "raise_error(concat(file, ' ends within a quoted field, or holds a stray quote'))"
    group_state_df = line_groups_df.filter(
        "earlier = 0 OR odd != 0 OR toggled % 2 = 1"
    ).selectExpr(
        *_LINE_GROUP_KEYS,
        "odd",
        f"IF(in_all % 2 = 0, toggled, {quote_error}) AS toggled",
        "IF(earlier = 0, first, NULL) AS header",
    )
    annotated_df = join_dimension(
        lines_df, store_sized(group_state_df, scratch), _LINE_GROUP_KEYS
    ).selectExpr(
        "*",
        "coalesce(toggled + bit_count(odd & ~(-1L << place)), 0) AS before",
        "line <=> header AS is_header",
    )
    is_single_line = "toggles = 0 AND before % 2 = 0"
    single_line_df = annotated_df.filter(
        f"{is_single_line} AND (value != '' OR is_header)"
    )
    multiline_df = _merge_multiline_records(
        annotated_df.filter(f"NOT ({is_single_line})"), line_sep, delimiter
    )
    return single_line_df.selectExpr("value AS record", "is_header").union(multiline_df)


def _merge_multiline_records(
    lines_df: DataFrame, line_sep: str, delimiter: str
) -> DataFrame:
    """Reassemble multiline records. Only their first and last lines have an odd quote count."""
    delimiter_regex = re.escape(delimiter)
    open_field_regex = '"(?:[^"]++|"")*+'
    first_line_regex = rf'^(?:(?:{open_field_regex}"|[^"{delimiter_regex}]*+){delimiter_regex})*+{open_field_regex}\z'
    is_valid = f"before % 2 = 1 OR value RLIKE {literal(first_line_regex)}"
    text_expr = (
        f"IF({is_valid}, value, raise_error(concat(file, ' holds a stray quote')))"
    )
    part_expr = f"struct(start, line, {text_expr} AS text) AS part"
    return aggregate(
        lines_df.selectExpr("file", "before DIV 2 AS number", "is_header", part_expr),
        ["file", "number"],
        record=f"array_join(sort_array(collect_list(part)).text, {literal(line_sep)})",
        is_header="bool_or(is_header)",
    ).select("record", "is_header")
