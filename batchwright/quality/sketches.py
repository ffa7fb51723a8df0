"""Fixed-size sketches for statistics whose exact computation would shuffle the whole extract."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from batchwright.functions.parsing import AMOUNT_TYPE
from batchwright.functions.sql_text import is_in, literal, stack
from batchwright.functions.text import fold
from batchwright.operators.control import select_batches
from batchwright.operators.grouping import aggregate, value_counts
from batchwright.operators.joins import Sized, join_dimension, measure_size
from batchwright.operators.partitions import coalesce_for_sketching
from batchwright.plans.feed import BATCH_DATE, Feed, Field
from batchwright.plans.tables import Table
from batchwright.sources.scratch import materialize
from batchwright.sources.warehouse import Warehouse

# 2^15 HyperLogLog buckets take 32 KB and give a standard error of 0.6%.
_SKETCH_BITS = 15

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Below this limit, an amount with four decimal places round-trips exactly through a double.
_MAX_EXACT_DOUBLE_AMOUNT = 10**11


def store_sketches(
    warehouse: Warehouse,
    feed: Feed,
    columns: Sequence[str],
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Write a sketch of the normalized values per batch and column; return all stored sketches.

    If ``dates`` is given, only those batches are read, and the other batches' sketches are kept.
    """
    schema = {BATCH_DATE: "date", "column_name": "string", "sketch": "binary"}
    table = Table(f"{feed.extract_name}_sketches", schema, partitioned_by=BATCH_DATE)
    extract = warehouse.read(feed.extract)
    if dates is None:
        return warehouse.replace(table, _build_sketches(extract, columns))
    sketches = _build_sketches(select_batches(extract, dates), columns)
    warehouse.transaction().drop_dates(table, dates).append(table, sketches).commit()
    return warehouse.read(table)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts using only the sketches."""
    cumulative_sketch = (
        f"hll_union_agg(sketch) OVER (PARTITION BY column_name ORDER BY {BATCH_DATE})"
    )
    return sketches.selectExpr(
        BATCH_DATE,
        "column_name",
        "hll_sketch_estimate(sketch) AS in_batch",
        f"hll_sketch_estimate({cumulative_sketch}) AS to_date",
    )


def amount_quantiles(extract: DataFrame, amount: Field, currency: Field) -> DataFrame:
    """Count the positive amounts and estimate three quantiles per batch and currency.

    The sketch uses doubles, which are precise to only 15 digits. A larger estimate is resolved by
    rank to one of the decimal amounts that cast to the same double.
    """
    group_columns = [BATCH_DATE, "currency"]
    amounts = extract.selectExpr(
        BATCH_DATE, f"{fold(currency.value)} AS currency", f"{amount.value} AS amount"
    ).filter("amount > 0")
    levels = f"array({', '.join(map(str, _QUANTILES.values()))})"
    percentile_expr = f"percentile_approx(double(amount), {levels}, 1000)"
    estimates = materialize(
        aggregate(
            coalesce_for_sketching(amounts),
            group_columns,
            amounts="count(*)",
            found=percentile_expr,
        ).selectExpr(
            *group_columns,
            "amounts",
            f"inline(arrays_zip({levels}, found)) AS (level, estimate)",
        )
    )
    is_exact = f"estimate < {_MAX_EXACT_DOUBLE_AMOUNT}"
    quantiles = estimates.filter(is_exact).selectExpr(
        *group_columns, "amounts", "level", f"CAST(estimate AS {AMOUNT_TYPE}) AS amount"
    )
    if (imprecise := measure_size(estimates.filter(f"NOT {is_exact}"))).size:
        quantiles = quantiles.union(
            _refine_quantile_estimates(amounts, imprecise, group_columns)
        )
    pivot_exprs = {
        name: f"max(amount) FILTER (WHERE level = {q})"
        for name, q in _QUANTILES.items()
    }
    return aggregate(quantiles, [*group_columns, "amounts"], **pivot_exprs)


def heavy_hitters(
    extract: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Count each column's normalized values that occur in at least ``min_percent`` of the rows.

    The first pass keeps a few hundred counters per column and has no false negatives. The second
    counts only those candidates exactly, so the long tail of rare values is never shuffled.
    """
    hash_exprs = {column: f"xxhash64({fold(column)})" for column in columns}
    hashed = extract.selectExpr(
        *(f"{expr} AS {column}" for column, expr in hash_exprs.items())
    )
    candidates = (
        coalesce_for_sketching(hashed)
        .stat.freqItems(list(columns), min_percent / 200)
        .first()
    )
    value_exprs = {
        column: f"IF({is_in(hash_exprs[column], candidate_hashes)}, {fold(column)}, NULL)"
        for column, candidate_hashes in zip(columns, candidates, strict=True)
    }
    counts = value_counts(extract, [], value_exprs, "column_name")
    return (
        counts.selectExpr(
            "*", "sum(row_count) OVER (PARTITION BY column_name) AS all_rows"
        )
        .filter(f"value IS NOT NULL AND row_count * 100 >= all_rows * {min_percent}")
        .drop("all_rows")
    )


def _refine_quantile_estimates(
    amounts: DataFrame, estimates: Sized, group_columns: Sequence[str]
) -> DataFrame:
    """Pick the nearest-rank amount among those (at most 1,251) that share an estimate's double."""
    keys = [*group_columns, "amounts", "level"]
    up_to_estimate = join_dimension(amounts, estimates, group_columns, "inner").filter(
        "double(amount) <= estimate"
    )
    tied = up_to_estimate.selectExpr(
        *keys, "IF(double(amount) = estimate, amount, NULL) AS tied"
    )
    rank_expr = f"sum(n) OVER (PARTITION BY {', '.join(keys)} ORDER BY tied) AS rank"
    ranked = aggregate(tied, tied.columns, n="count(*)").selectExpr("*", rank_expr)
    nearest_amount = (
        "coalesce(min(tied) FILTER (WHERE rank >= level * amounts), max(tied))"
    )
    return aggregate(ranked, keys, amount=nearest_amount)


def _build_sketches(extract: DataFrame, columns: Sequence[str]) -> DataFrame:
    normalized = extract.selectExpr(
        BATCH_DATE, *(f"nullif({fold(c)}, '') AS {c}" for c in columns)
    )
    sketch_exprs = {
        column: f"hll_sketch_agg({column}, {_SKETCH_BITS})" for column in columns
    }
    return aggregate(
        coalesce_for_sketching(normalized), [BATCH_DATE], **sketch_exprs
    ).selectExpr(
        BATCH_DATE, stack(["column_name", "sketch"], [(literal(c), c) for c in columns])
    )
