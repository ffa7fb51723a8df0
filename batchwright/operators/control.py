"""Control table operations for tracking each target's loaded and pending batches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.functions.sql_text import is_in, literal
from batchwright.operators.conform import replace_columns
from batchwright.operators.grouping import aggregate
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.plans.run import Run
from batchwright.sources.inline import create_literal_df

_LOAD_KEY = ["target_tbl_name", "src_file_date"]


def select_batches(extract: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter to the given batch dates, using literals to allow predicate pushdown."""
    return extract.filter(is_in(BATCH_DATE, dates))


def batch_sizes(extract: DataFrame) -> dict[date, int]:
    """Collect the row count of each batch, oldest first. There is at most one batch per day."""
    return dict(
        sorted(aggregate(extract, [BATCH_DATE], batch_rows="count(*)").collect())
    )


def batch_calendar(extract: DataFrame) -> DataFrame:
    """Return one row per batch with its size and adjacent batches; small enough to broadcast."""
    sizes = batch_sizes(extract)
    dates = [None, *sizes, None]
    rows = [
        {
            BATCH_DATE: batch_date,
            "batch_rows": sizes[batch_date],
            "previous_date": previous_date,
            "previous_rows": sizes.get(previous_date),
            "next_date": next_date,
        }
        for previous_date, batch_date, next_date in zip(
            dates, dates[1:], dates[2:], strict=False
        )
    ]
    adjacent_ddl = "previous_date date, previous_rows bigint, next_date date"
    ddl = f"{BATCH_DATE} date, batch_rows bigint, {adjacent_ddl}"
    return create_literal_df(extract.sparkSession, rows, ddl)


def batch_totals(extract: DataFrame) -> DataFrame:
    """Compute ``batch_rows`` and ``last_loaded_at`` for each batch."""
    return aggregate(
        extract, [BATCH_DATE], batch_rows="count(*)", last_loaded_at="max(loaded_at)"
    )


def batch_states(totals: DataFrame, control: DataFrame, feed: Feed) -> DataFrame:
    """Expand ``batch_totals`` to one row per target and batch, with a ``reason`` if pending."""
    reason_expr = """CASE WHEN src_tbl_name IS NULL THEN 'NEW'
                     WHEN reprocess_flag = 1 THEN 'FLAGGED'
                     WHEN coalesce(src_tbl_load_datetm < last_loaded_at, true) THEN 'LATE' END"""
    return _join_control(
        _explode_targets(totals, feed), control, feed, "left"
    ).selectExpr(*_LOAD_KEY, f"{reason_expr} AS reason", "batch_rows", "last_loaded_at")


def get_pending_loads(extract: DataFrame, control: DataFrame, feed: Feed) -> DataFrame:
    """Return the pending rows of ``batch_states``, numbered oldest first within each target."""
    position_expr = (
        "row_number() OVER (PARTITION BY target_tbl_name ORDER BY src_file_date)"
    )
    pending_df = batch_states(batch_totals(extract), control, feed).filter(
        "reason IS NOT NULL"
    )
    return pending_df.selectExpr("*", f"{position_expr} AS queue_position")


def record_loads(
    control: DataFrame, loads: DataFrame, feed: Feed, run: Run
) -> DataFrame:
    """Return the feed's control rows after upserting ``loads`` (rows of ``batch_states``).

    A first load inserts a row. A reload adds its rows to the count, clears the reprocess flag
    and sets the update audit columns.
    """
    is_new = "src_tbl_name IS NULL"
    upsert_exprs = {
        "src_tbl_name": literal(feed.extract.control_name),
        "target_tbl_load_datetm": literal(run.time),
        "src_tbl_load_datetm": "last_loaded_at",
        "src_tbl_rec_cnt": f"IF({is_new}, 0, src_tbl_rec_cnt) + batch_rows",
        "reprocess_flag": "0S",
        **{
            column: f"IF({is_new}, NULL, {expr})"
            for column, expr in run.update_stamp.items()
        },
    }
    upserted_df = replace_columns(
        _join_control(loads, control, feed, "full"),
        {
            column: f"IF(batch_rows IS NULL, {column}, {expr})"
            for column, expr in upsert_exprs.items()
        },
    )
    return upserted_df.selectExpr(*control.columns)


def filter_feed_control(control: DataFrame, feed: Feed) -> DataFrame:
    """Return the control rows for the feed's targets (at most one per target per day)."""
    return control.filter(_is_feed_row(feed))


def filter_fact_control(control: DataFrame, feed: Feed) -> DataFrame:
    """Return the control rows for the feed's fact table (at most one per day)."""
    return control.filter(_is_fact_row(feed))


def filter_loaded_rows(df: DataFrame, control: DataFrame, feed: Feed) -> DataFrame:
    """Return raw or conformed rows at or before the fact table's load watermark for their batch."""
    within_watermark = F.expr(
        f"{BATCH_DATE} = src_file_date AND loaded_at <= src_tbl_load_datetm"
    )
    return df.join(
        F.broadcast(filter_fact_control(control, feed)), within_watermark, "left_semi"
    )


def flag_for_reload(control: DataFrame, feed: Feed, batch_date: date) -> DataFrame:
    """Return ``control`` with the reprocess flag set on the fact table's row for ``batch_date``."""
    flag_expr = f"IF({_is_fact_row(feed)} AND src_file_date = {literal(batch_date)}, 1S, reprocess_flag)"
    return replace_columns(control, {"reprocess_flag": flag_expr})


def reconcile_counts(extract: DataFrame, control: DataFrame, feed: Feed) -> DataFrame:
    """Reconcile the recorded and staged row counts for each target and date."""
    status_expr = """CASE WHEN src_tbl_name IS NULL THEN 'NOT_LOADED'
                      WHEN batch_rows IS NULL THEN 'NO_BATCH'
                      WHEN src_tbl_rec_cnt IS NULL THEN 'UNKNOWN'
                      WHEN src_tbl_rec_cnt = batch_rows THEN 'MATCH'
                      WHEN src_tbl_rec_cnt < batch_rows THEN 'SHORT'
                      WHEN src_tbl_rec_cnt % batch_rows = 0 THEN 'RELOADED'
                      ELSE 'OVER' END"""
    batches = _explode_targets(batch_totals(extract), feed)
    return _join_control(batches, control, feed, "full").selectExpr(
        *_LOAD_KEY,
        "coalesce(batch_rows, 0) AS batch_rows",
        "src_tbl_rec_cnt AS control_count",
        f"{status_expr} AS verdict",
    )


def _explode_targets(totals: DataFrame, feed: Feed) -> DataFrame:
    return totals.selectExpr(
        f"explode(array({', '.join(map(literal, feed.targets))})) AS target_tbl_name",
        f"{BATCH_DATE} AS src_file_date",
        "batch_rows",
        "last_loaded_at",
    )


def _join_control(
    loads: DataFrame, control: DataFrame, feed: Feed, how: str
) -> DataFrame:
    return loads.join(filter_feed_control(control, feed), _LOAD_KEY, how)


def _is_feed_row(feed: Feed) -> str:
    source = literal(feed.extract.control_name)
    return f"src_tbl_name = {source} AND {is_in('target_tbl_name', feed.targets)}"


def _is_fact_row(feed: Feed) -> str:
    source = literal(feed.extract.control_name)
    target = literal(feed.fact.control_name)
    return f"src_tbl_name = {source} AND target_tbl_name = {target}"
