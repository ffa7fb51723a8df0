"""Window aggregates over ordered groups that may be too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.operators.grouping import aggregate
from batchwright.session import window_limit
from batchwright.sources.scratch import Scratch, materialize

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate that can be computed per slice (range partition) and then combined.

    ``aggregate`` applies to both rows and slice summaries. ``summary`` reduces a slice to a partial
    aggregate, and ``combine`` merges a row's local result with the carryover from other slices.
    """

    value: str
    frame: str
    aggregate: str
    summary: str
    combine: str


def sum_before(value: str) -> RunningAggregate:
    """Sum ``value`` over the preceding rows in the group, giving 0 for the first row."""
    template = "coalesce(sum({value}) {over}, 0)"
    return RunningAggregate(
        value,
        _PRECEDING_FRAME,
        template,
        "sum({value})",
        "{local} + coalesce({carried}, 0)",
    )


def group_sum(value: str) -> RunningAggregate:
    """Sum ``value`` over the whole group."""
    template = "sum({value}) {over}"
    return RunningAggregate(
        value,
        _UNBOUNDED_FRAME,
        template,
        "sum({value})",
        "coalesce({carried}, {local})",
    )


def last_before(value: str) -> RunningAggregate:
    """Take the last non-null ``value`` from the preceding rows in the group."""
    template = "last({value}, true) {over}"
    summary = "{last_by}({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)"
    return RunningAggregate(
        value, _PRECEDING_FRAME, template, summary, "coalesce({local}, {carried})"
    )


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    /,
    *,
    descending: bool = False,
    largest_group: int | None = None,
    scratch: Scratch | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, ordered by ``order_by`` within each group.

    ``order_by`` must be unique within a group; null is a valid group key. If the largest group
    (counted here unless provided) is within the window limit, a regular window is used. Otherwise
    the rows are range-partitioned into even slices that are aggregated independently and exchange
    only their summaries. The slices are materialized, in ``scratch`` if provided.
    """
    if largest_group is None:
        group_sizes_df = aggregate(df, group_by, size="count(*)")
        largest_group = group_sizes_df.selectExpr("coalesce(max(size), 0)").first()[0]
    sort_order = ", ".join(
        f"{column} DESC" if descending else column for column in order_by
    )
    if largest_group <= window_limit(df.sparkSession):
        return df.selectExpr(
            "*", *_window_columns(aggregates, ", ".join(group_by), sort_order)
        )

    sliced_df = materialize(_slice(df, group_by, order_by), scratch)
    partial_df = sliced_df.selectExpr(
        "*", *_window_columns(aggregates, "_group, _slice", sort_order)
    )
    carryover_df = F.broadcast(
        _compute_slice_carryover(sliced_df, aggregates, order_by, descending)
    )
    combine_exprs = [
        f"{agg.combine.format(local=name, carried=f'_carried_{name}')} AS {name}"
        for name, agg in aggregates.items()
    ]
    return partial_df.join(carryover_df, ["_group", "_slice"], "left").selectExpr(
        *df.columns, *combine_exprs
    )


def lower_medians(df: DataFrame, group_by: Sequence[str], value: str) -> DataFrame:
    """Return each group's ``group_rows`` and exact ``median``, the value at rank ceil(n / 2)."""
    counts_df = materialize(aggregate(df, [*group_by, value], repeats="count(*)"))
    ranked_df = with_running_aggregates(
        counts_df,
        group_by,
        [value],
        below=sum_before("repeats"),
        group_rows=group_sum("repeats"),
    )
    medians_df = ranked_df.filter(
        "2 * below < group_rows AND 2 * (below + repeats) >= group_rows"
    )
    return medians_df.selectExpr(*group_by, "group_rows", f"{value} AS median")


def _window_columns(
    aggregates: dict[str, RunningAggregate], partition_by: str, sort_order: str
) -> list[str]:
    return [
        f"{_window_expr(agg, agg.value, partition_by, sort_order)} AS {name}"
        for name, agg in aggregates.items()
    ]


def _window_expr(
    agg: RunningAggregate, value: str, partition_by: str, sort_order: str
) -> str:
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {sort_order} {agg.frame})"
    return agg.aggregate.format(value=value, over=window)


def _slice(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign slice IDs by range. Bounds are sampled, so IDs are only stable once materialized."""
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    slice_columns = [
        f"struct({', '.join(group_by)}) AS _group",
        "spark_partition_id() AS _slice",
    ]
    return partitioned_df.selectExpr("*", *slice_columns)


def _compute_slice_carryover(
    sliced_df: DataFrame,
    aggregates: dict[str, RunningAggregate],
    order_by: Sequence[str],
    descending: bool,
) -> DataFrame:
    """Compute the carryover for groups that cross slice boundaries: at most two rows per slice."""
    template_args = {
        "last_by": "min_by" if descending else "max_by",
        "position": f"struct({', '.join(order_by)})",
    }
    summary_exprs = {
        name: agg.summary.format(value=agg.value, **template_args)
        for name, agg in aggregates.items()
    }
    slice_order = "_slice DESC" if descending else "_slice"
    return (
        aggregate(sliced_df, ["_group", "_slice"], **summary_exprs)
        .selectExpr(
            "_group",
            "_slice",
            "count(*) OVER (PARTITION BY _group) AS _slices",
            *(
                f"{_window_expr(agg, name, '_group', slice_order)} AS _carried_{name}"
                for name, agg in aggregates.items()
            ),
        )
        .filter("_slices > 1")
    )
