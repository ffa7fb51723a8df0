"""Plausibility checks for stored values that are individually valid but mutually inconsistent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from batchwright.functions.comparison import nullify_placeholder_date
from batchwright.functions.sql_text import literal, stack
from batchwright.functions.text import fold, is_filled
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.operators.ordered import lower_medians


def find_out_of_order_dates(
    fact: DataFrame, keys: Sequence[str], date_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return a row per fact row and (earlier, later) column pair whose known dates are reversed."""
    date_diffs = [
        (
            literal(earlier),
            literal(later),
            f"datediff({nullify_placeholder_date(earlier)}, {nullify_placeholder_date(later)})",
        )
        for earlier, later in date_pairs
    ]
    unpivoted = fact.selectExpr(
        *keys, stack(["earlier_column", "later_column", "days_early"], date_diffs)
    )
    return unpivoted.filter("days_early > 0")


def find_amount_outliers(
    fact: DataFrame,
    keys: Sequence[str],
    amount: str,
    peers: Sequence[str],
    factor: int = 5,
    min_group_size: int = 5,
) -> DataFrame:
    """Find positive amounts more than ``factor`` times above or below their peer group's median.

    Rows are grouped by their normalized ``peers`` columns. Rows where any is blank are excluded.
    """
    amounts = fact.filter(
        " AND ".join([f"{amount} > 0", *map(is_filled, peers)])
    ).selectExpr(
        *keys,
        f"{amount} AS amount",
        *(f"{fold(column)} AS {column}" for column in peers),
    )
    medians = lower_medians(amounts, peers, "amount").filter(
        f"group_rows >= {min_group_size}"
    )
    direction = f"""CASE WHEN amount > {factor} * median THEN 'HIGH'
                         WHEN {factor} * amount < median THEN 'LOW' END"""
    compared = join_dimension(amounts, store_sized(medians), peers, "inner").selectExpr(
        *keys,
        "amount",
        "median AS median_amount",
        "group_rows",
        f"{direction} AS direction",
    )
    return compared.filter("direction IS NOT NULL")
