"""Aggregation helpers. All use partial aggregation, so a hot key shuffles one row per task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.functions.sql_text import literal, stack


def aggregate(
    rows: DataFrame, group_keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Group by ``group_keys`` and compute a column for each named SQL aggregate."""
    columns = [F.expr(f"{measure} AS {name}") for name, measure in measures.items()]
    return rows.groupBy(*group_keys).agg(*columns)


def get_latest_rows(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    /,
    **measures: str,
) -> DataFrame:
    """Return the full row with the highest ``order_by`` value in each group, plus any measures."""
    payload = ", ".join(column for column in rows.columns if column not in group_keys)
    latest_expr = f"max_by(struct({payload}), struct({', '.join(order_by)}))"
    return aggregate(rows, group_keys, _latest=latest_expr, **measures).selectExpr(
        *group_keys, "_latest.*", *measures
    )


def value_counts(
    rows: DataFrame,
    group_keys: Sequence[str],
    exprs: Mapping[str, str],
    label_column: str,
) -> DataFrame:
    """Count the values of several expressions in one scan.

    The output columns are ``group_keys``, ``label_column`` (the expression's name in ``exprs``),
    ``value`` and ``row_count``.
    """
    # Positions are cheaper to hash and shuffle than names, which are restored after aggregation.
    indexed_exprs = [
        (str(position), expr) for position, expr in enumerate(exprs.values(), 1)
    ]
    unpivoted_df = rows.selectExpr(
        *group_keys, stack(["position", "value"], indexed_exprs)
    )
    label_expr = f"elt(position, {', '.join(map(literal, exprs))}) AS {label_column}"
    counts = aggregate(unpivoted_df, unpivoted_df.columns, row_count="count(*)")
    return counts.selectExpr(*group_keys, label_expr, "value", "row_count")
