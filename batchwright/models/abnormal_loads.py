"""Detect loads that are anomalous relative to their feed's history.

Each load measure gets a robust z-score: its deviation from the feed's median, divided by the
feed's spread. Medians and quartiles are robust to the outliers being detected. Spread estimates
from a short history are unreliable, so they are shrunk toward the median spread across feeds.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import concat_matching_names
from batchwright.functions.times import micros_between
from batchwright.monitoring.runs import TASK_AND_DATE, summarize_load_runs
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.sources.scratch import materialize

_FEED_KEY = ["target_tbl_name", "src_tbl_name"]

# Minimum number of loads needed to establish a feed's baseline.
MIN_HISTORY = 4
# Weight, in loads, of the prior (the median spread across feeds) in each feed's spread estimate.
_PRIOR_LOADS = 10


@dataclass(frozen=True)
class Measure:
    """A measure's column, variance-stabilizing transform and minimum spread."""

    column: str
    scaled: str
    min_spread: float


MEASURES = {
    "volume": Measure("staged_rows", "ln(1 + staged_rows)", 0.1),
    "arrival": Measure("arrival_hours", "asinh(arrival_hours)", 0.2),
    "updates": Measure("update_share", "asin(sqrt(update_share))", 0.05),
}


def compute_load_measures(control: DataFrame, log: DataFrame) -> DataFrame:
    """Compute each recorded batch's row count, hours from batch date to arrival, and update ratio.

    Reloads accumulate in the control table and change few rows, so volume is the row count per
    successful run, and the update ratio comes from the first successful run.
    """
    update_ratio = (
        "try_divide(records_updated, double(records_inserted) + records_updated)"
    )
    success_stats = aggregate(
        summarize_load_runs(log).filter("outcome = 'END'"),
        TASK_AND_DATE,
        successes="count(*)",
        logged_rows="max_by(rows_staged, attempt)",
        update_share=f"min_by({update_ratio}, attempt)",
    )
    delay_micros = micros_between(
        "CAST(src_file_date AS timestamp_ntz)", "src_tbl_load_datetm"
    )
    tasks = control.selectExpr("*", "concat('LOAD_', target_tbl_name) AS task_name")
    return join_dimension(tasks, store_sized(success_stats), TASK_AND_DATE).selectExpr(
        *_FEED_KEY,
        "src_file_date",
        "coalesce(src_tbl_rec_cnt DIV coalesce(successes, 1), logged_rows) AS staged_rows",
        f"{delay_micros} / 3.6e9 AS arrival_hours",
        "update_share",
    )


def flag_abnormal(loads: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Add baselines, scores and anomaly ``reasons`` to the output of ``compute_load_measures``.

    A score is the distance from the baseline in standard deviations; it is null if the measure is
    missing or the feed has too little history. ``is_abnormal`` is true if any reason applies, and
    null if the load could not be scored on any measure.
    """
    loads = materialize(loads)
    baseline_exprs = {
        name: _baseline_stats_expr(measure) for name, measure in MEASURES.items()
    }
    baselines = store_sized(aggregate(loads, _FEED_KEY, **baseline_exprs))
    median_spread_exprs = {
        name: f"percentile_approx({name}.spread, 0.5)" for name in MEASURES
    }
    median_spreads = aggregate(baselines.rows, [], **median_spread_exprs).first()

    columns = []
    for name, measure in MEASURES.items():
        prior = _PRIOR_LOADS * (median_spreads[name] or 0.0)
        spread = f"({name}.loads * {name}.spread + {prior}D) / ({name}.loads + {_PRIOR_LOADS})"
        z_score = f"({measure.scaled} - {name}.centre) / greatest({spread}, {measure.min_spread}D)"
        columns += [
            f"{name}.usual AS usual_{measure.column}",
            f"{z_score} AS {name}_score",
        ]
    reasons = {
        "LOW_VOLUME": f"volume_score < -{threshold}",
        "HIGH_VOLUME": f"volume_score > {threshold}",
        "LATE_ARRIVAL": f"arrival_score > {threshold}",
        "EARLY_ARRIVAL": f"arrival_score < -{threshold}",
        "MANY_UPDATES": f"updates_score > {threshold}",
        "FEW_UPDATES": f"updates_score < -{threshold}",
    }
    scored = join_dimension(loads, baselines, _FEED_KEY).selectExpr(
        *loads.columns, *columns
    )
    has_score = " OR ".join(f"{name}_score IS NOT NULL" for name in MEASURES)
    is_abnormal_expr = f"IF({has_score}, reasons IS NOT NULL, NULL) AS is_abnormal"
    return scored.selectExpr(
        "*", f"{concat_matching_names(reasons)} AS reasons", is_abnormal_expr
    )


def _baseline_stats_expr(measure: Measure) -> str:
    quartiles = f"percentile_approx({measure.scaled}, array(0.25, 0.5, 0.75))"
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    return f"""IF(count({measure.scaled}) < {MIN_HISTORY}, NULL, named_struct(
        'loads', count({measure.scaled}),
        'usual', percentile_approx({measure.column}, 0.5),
        'centre', {quartiles}[1],
        'spread', ({quartiles}[2] - {quartiles}[0]) / 1.349))"""
