"""Reports on staged batches and their control table records."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.functions.sql_text import literal
from batchwright.functions.times import micros_between
from batchwright.operators.grouping import aggregate
from batchwright.plans.feed import BATCH_DATE, Feed


def batch_profiles(
    extract: DataFrame, feed: Feed, late_after_hours: int = 24
) -> DataFrame:
    """Profile each batch: row count, distinct rows and keys, arrival times and late rows."""
    first_arrivals = aggregate(extract, [BATCH_DATE], began="min(loaded_at)")
    keyed_df = extract.selectExpr(
        BATCH_DATE, "row_id", "loaded_at", f"{feed.match_value} AS match_key"
    )
    return aggregate(
        keyed_df.join(F.broadcast(first_arrivals), BATCH_DATE),
        [BATCH_DATE],
        row_count="count(*)",
        distinct_rows="count(DISTINCT row_id)",
        distinct_keys="count(DISTINCT match_key) FILTER (WHERE match_key != '')",
        first_loaded_at="min(loaded_at)",
        last_loaded_at="max(loaded_at)",
        late_rows=f"count_if(loaded_at > began + INTERVAL {late_after_hours} HOURS)",
    )


def feed_freshness(control: DataFrame, today: date) -> DataFrame:
    """Return the freshness, longest batch gap and mean load latency per target and source."""
    feed_keys = ["target_tbl_name", "src_tbl_name"]
    # A feed has one control row per date, which bounds the size of each window partition.
    previous_date_expr = f"lag(src_file_date) OVER (PARTITION BY {', '.join(feed_keys)} ORDER BY src_file_date)"
    latency_expr = micros_between("src_tbl_load_datetm", "target_tbl_load_datetm")
    return aggregate(
        control.selectExpr(
            "*", f"datediff(src_file_date, {previous_date_expr}) AS gap_days"
        ),
        feed_keys,
        batches="count(*)",
        last_file_date="max(src_file_date)",
        days_behind=f"datediff({literal(today)}, max(src_file_date))",
        longest_gap_days="max(gap_days)",
        flagged="count_if(reprocess_flag = 1)",
        mean_wait_seconds=f"avg({latency_expr}) / 1e6",
    )


def target_totals(control: DataFrame, log: DataFrame, loaded_at: datetime) -> DataFrame:
    """Summarize each target's control rows, those stamped ``loaded_at``, and logged load counts."""
    control_totals = aggregate(
        control,
        ["target_tbl_name"],
        control_rows="count(*)",
        control_total="sum(src_tbl_rec_cnt)",
        stamped_rows=f"count_if(target_tbl_load_datetm = {literal(loaded_at)})",
    )
    log_totals = aggregate(
        log.filter("event_step = 'LOAD' AND event_name = 'END'"),
        ["task_name"],
        loads_ended="count(*)",
        inserted="sum(records_inserted)",
        updated="sum(records_updated)",
    )
    join_condition = F.expr("task_name = concat('LOAD_', target_tbl_name)")
    return (
        control_totals.join(log_totals, join_condition, "left")
        .drop("task_name")
        .fillna(0)
    )


def find_unmatched_loads(control: DataFrame, log: DataFrame) -> DataFrame:
    """Find successful loads, by task and date, recorded only in the log or the control table."""
    log_loads = log.filter(
        "event_step = 'LOAD' AND event_name = 'END' AND src_file_date IS NOT NULL"
    ).selectExpr("task_name", "src_file_date", "true AS in_log", "event_time")
    control_loads = control.selectExpr(
        "concat('LOAD_', target_tbl_name)",
        "src_file_date",
        "false",
        "target_tbl_load_datetm",
    )
    mismatch_expr = "CASE WHEN every(in_log) THEN 'LOG_ONLY' WHEN NOT any(in_log) THEN 'CONTROL_ONLY' END"
    return aggregate(
        log_loads.union(control_loads),
        ["task_name", "src_file_date"],
        problem=mismatch_expr,
        entries="count(*)",
        last_seen="max(event_time)",
    ).filter("problem IS NOT NULL")
