"""Parse raw text rows into typed rows and validate them.

A *conformed* row contains ``row_id``, the batch date, ``loaded_at``, the match key, every field
parsed by its rule (categories remain cleaned names) and ``bad_columns``. It is *valid* if its key
is not blank and no strict rule rejected a value.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from batchwright.functions.comparison import coalesce_to_default
from batchwright.functions.sql_text import (
    isolate_codegen,
    literal,
    concat_matching_names,
    stack,
)
from batchwright.functions.text import clean, fold, is_filled
from batchwright.operators.filters import filter_without_pushdown
from batchwright.operators.grouping import aggregate, get_latest_rows
from batchwright.operators.partitions import repartition_if_skewed
from batchwright.plans.feed import ARRIVAL_ORDER, BATCH_DATE, Feed, Field


def clean_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the given string columns and convert blanks to null."""
    first, *rest = columns
    clean_exprs = {first: isolate_codegen(clean(first)), **{c: clean(c) for c in rest}}
    return replace_columns(df, clean_exprs)


def fill_nulls(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Replace nulls in the given columns with their type's default: '', 1900-01-01 or 0."""
    return replace_columns(
        df,
        {column: coalesce_to_default(column, t) for column, t in column_types.items()},
    )


def replace_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace columns with the given SQL expressions, preserving column order."""
    return df.selectExpr(
        *(f"{exprs[c]} AS {c}" if c in exprs else c for c in df.columns)
    )


def read_fields(
    extract: DataFrame,
    fields: Sequence[Field],
    passthrough_columns: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Select ``passthrough_columns`` followed by the parsed ``fields``.

    If any field is strict, add ``bad_values`` with the number of rejected values in each row.
    """
    columns = [*passthrough_columns, *(field.conformed for field in fields)]
    invalid_flags = [
        f"CAST({_is_invalid_value(field)} AS int)"
        for field in fields
        if field.rule.strict
    ]
    if invalid_flags:
        columns.append(f"{' + '.join(invalid_flags)} AS bad_values")
    return _parse_with_raw_text(extract, fields, passthrough_columns).selectExpr(
        *columns
    )


def conform(extract: DataFrame, feed: Feed, keep_rejected: bool = False) -> DataFrame:
    """Return one conformed row per extract row.

    ``keep_rejected`` adds ``rejected``, which holds the raw values of an invalid row, else null.
    """
    bad_columns = concat_matching_names(
        {f.source: _is_invalid_value(f) for f in feed.strict_fields}
    )
    source_columns = ", ".join(field.source for field in feed.fields)
    raw_row_exprs = [f"array({source_columns}) AS _whole"] if keep_rejected else []
    parsed_df = _parse_with_raw_text(
        repartition_if_skewed(extract), feed.fields, [*ARRIVAL_ORDER, *raw_row_exprs]
    )
    columns = [
        *ARRIVAL_ORDER,
        f"{fold(feed.key.target)} AS {feed.match_key}",
        *(field.conformed for field in feed.fields),
        f"{bad_columns} AS bad_columns",
    ]
    if keep_rejected:
        reject_conditions = [
            f"{feed.key.target} IS NULL",
            *map(_is_invalid_value, feed.strict_fields),
        ]
        columns.append(
            f"IF({' OR '.join(reject_conditions)}, _whole, NULL) AS rejected"
        )
    return parsed_df.selectExpr(*columns)


def filter_valid_rows(conformed: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid conformed rows, dropping the ``bad_columns`` column."""
    is_valid = f"{feed.key.target} IS NOT NULL AND bad_columns IS NULL"
    return filter_without_pushdown(conformed, is_valid).drop("bad_columns")


def get_rejected_rows(conformed: DataFrame, feed: Feed) -> DataFrame:
    """Restore the raw rows saved in ``rejected``, with ``bad_columns`` and ``reason``."""
    raw_exprs = {
        field.source: f"rejected[{index}]" for index, field in enumerate(feed.fields)
    }
    reason_expr = _rejection_reason_expr(raw_exprs[feed.key.source])
    return conformed.filter("rejected IS NOT NULL").selectExpr(
        *(
            f"{raw_exprs.get(column, column)} AS {column}"
            for column in feed.extract.columns
        ),
        "bad_columns",
        f"{reason_expr} AS reason",
    )


def get_latest_valid_rows(
    conformed: DataFrame, feed: Feed, per_batch: bool = False
) -> DataFrame:
    """Return the latest valid row per key, across all batches or within each batch."""
    group_keys = [feed.match_key, BATCH_DATE] if per_batch else [feed.match_key]
    return get_latest_rows(
        filter_valid_rows(conformed, feed), group_keys, ARRIVAL_ORDER
    )


def with_validation_errors(extract: DataFrame, feed: Feed) -> DataFrame:
    """Add ``bad_columns`` and ``reason`` (BLANK_KEY, BAD_VALUE, or null if valid) to raw rows."""
    bad_columns = concat_matching_names(
        {f.source: _is_rejected(f) for f in feed.strict_fields}
    )
    validated_df = extract.selectExpr("*", f"{bad_columns} AS bad_columns")
    return validated_df.selectExpr(
        "*", f"{_rejection_reason_expr(feed.key.source)} AS reason"
    )


def bad_values(extract: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per distinct extract row and rejected value, preserving the raw text."""
    key, strict_fields = feed.key, feed.strict_fields
    rejected_df = extract.selectExpr(
        "row_id",
        BATCH_DATE,
        f"{isolate_codegen(key.value)} AS {key.target}",
        *(
            f"IF({_is_rejected(f)}, {f.source}, NULL) AS {f.source}"
            for f in strict_fields
        ),
    )
    unpivot_expr = stack(
        ["column_name", "raw_value"],
        [(literal(f.source), f.source) for f in strict_fields],
    )
    unpivoted_df = rejected_df.selectExpr(
        "row_id", BATCH_DATE, key.target, unpivot_expr
    )
    return unpivoted_df.filter("raw_value IS NOT NULL").distinct()


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Find invalid merge keys: BLANK, or duplicated within a batch (COPY or RESENT)."""
    counts = aggregate(
        df,
        [BATCH_DATE, key],
        row_count="count(*)",
        distinct_rows="count(DISTINCT row_id)",
    )
    violation_expr = f"""CASE WHEN {key} = '' THEN 'BLANK'
                       WHEN distinct_rows = 1 THEN 'COPY'
                       ELSE 'RESENT' END"""
    return counts.filter(f"{key} = '' OR row_count > 1").selectExpr(
        "*", f"{violation_expr} AS problem"
    )


def _rejection_reason_expr(raw_key: str) -> str:
    return f"""CASE WHEN NOT {is_filled(raw_key)} THEN 'BLANK_KEY'
                    WHEN bad_columns IS NOT NULL THEN 'BAD_VALUE' END"""


def _is_rejected(field: Field) -> str:
    """Build a SQL predicate matching raw rows where the field is non-blank but parses to null."""
    return f"({is_filled(field.source)} AND {field.value} IS NULL)"


def _parse_with_raw_text(
    extract: DataFrame, fields: Sequence[Field], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Select typed values alongside the raw text of strict fields, so each is parsed only once."""
    first, *rest = fields
    return extract.selectExpr(
        *passthrough_columns,
        f"{isolate_codegen(first.value)} AS {first.conformed}",
        *(f"{field.value} AS {field.conformed}" for field in rest),
        *(
            f"{field.source} AS _raw_{field.source}"
            for field in fields
            if field.rule.strict
        ),
    )


def _is_invalid_value(field: Field) -> str:
    return f"({field.conformed} IS NULL AND {is_filled('_raw_' + field.source)})"
