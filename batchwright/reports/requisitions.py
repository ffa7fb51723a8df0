"""A summary of the applications per requisition, published in the same commit as every load.

Counts are updated incrementally by subtracting a load's before images and adding its after images.
Minimum dates cannot be subtracted, so only requisitions whose minimum is retracted are recomputed.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame

from batchwright.functions.comparison import PLACEHOLDER_DATE, nullify_placeholder_date
from batchwright.functions.sql_text import literal
from batchwright.functions.text import fold
from batchwright.loads.backlog import load_backlog
from batchwright.loads.batches import FactLoadResult
from batchwright.loads.job import LoadJob
from batchwright.operators.grouping import aggregate
from batchwright.operators.images import IS_RETRACTION
from batchwright.operators.joins import join_dimension, measure_size, store_sized
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.feed import Feed
from batchwright.plans.run import Run
from batchwright.plans.tables import Table
from batchwright.sources.scratch import Scratch
from batchwright.sources.warehouse import Transaction, Warehouse

_KEY = {**dict.fromkeys(APPLICATIONS.system_columns, "bigint"), "req_key": "string"}
_METRIC_COLUMNS = {
    "applications": "bigint",
    "offers": "bigint",
    "hires": "bigint",
    "first_application": "date",
    "first_hire": "date",
    "days_to_fill": "int",
}

_COUNT_COLUMNS = ("applications", "offers", "hires")
_MIN_DATE_COLUMNS = ("first_application", "first_hire")
_DAYS_TO_FILL = "datediff(first_hire, first_application) AS days_to_fill"

SUMMARY = Table(
    "job_reqn_summary",
    {**_KEY, **_METRIC_COLUMNS, "last_change_batch": "date"},
    owner=APPLICATIONS.fact_name,
)

# Commit metadata key that records which fact table folders the summary covers.
_SUMMARIZED_FOLDERS_KEY = "summarized_folders"


def load_with_summary(
    warehouse: Warehouse, run: Run, feed: Feed = APPLICATIONS
) -> list[FactLoadResult]:
    """Load pending batches one at a time in tolerant mode, keeping ``SUMMARY`` in sync.

    The summary is rebuilt first if it is missing, or if another job changed the fact table.
    """
    if warehouse.marks.get(_SUMMARIZED_FOLDERS_KEY) != list(
        warehouse.folders_of(APPLICATIONS.fact)
    ):
        recomputed = summarize_requisitions(warehouse.read(APPLICATIONS.fact))
        compared = recomputed.join(
            _read_previous_summary(warehouse), list(_KEY), "left"
        )
        _publish(
            warehouse.transaction(), compared.selectExpr("*", "date(NULL) AS batch")
        ).commit()
    return load_backlog(
        LoadJob(warehouse, feed, run, [_update_summary]), batches_per_commit=1
    )


def summarize_requisitions(fact: DataFrame) -> DataFrame:
    """Compute metrics per requisition, reading eight columns and pre-aggregating them map-side."""
    metric_exprs = {c: f"sum({c})" for c in _COUNT_COLUMNS} | {
        c: f"min({c})" for c in _MIN_DATE_COLUMNS
    }
    return aggregate(_with_row_metrics(fact), list(_KEY), **metric_exprs).selectExpr(
        "*", _DAYS_TO_FILL
    )


def _with_row_metrics(rows: DataFrame) -> DataFrame:
    """Add row-level metrics to fact rows or change images, dropping those with no requisition."""
    is_declined_or_rescinded = (
        f"coalesce({nullify_placeholder_date('job_offr_decln_date')}, {nullify_placeholder_date('job_offr_rescind_date')})"
        " IS NOT NULL"
    )
    return rows.selectExpr(
        "*",
        f"{fold('job_reqn_id')} AS req_key",
        f"{nullify_placeholder_date('job_app_create_date')} AS first_application",
        f"IF({is_declined_or_rescinded}, NULL, {nullify_placeholder_date('job_offr_accpt_date')}) AS first_hire",
        "1L AS applications",
        f"bigint({nullify_placeholder_date('job_offr_sent_date')} IS NOT NULL) AS offers",
        "bigint(first_hire IS NOT NULL) AS hires",
    ).filter("req_key != ''")


def _update_summary(transaction: Transaction, images: DataFrame) -> None:
    """Incrementally update the summary from the transaction's fact table change images."""
    warehouse = transaction.warehouse
    keys = list(_KEY)
    with Scratch(warehouse.spark, "summary") as scratch:
        deltas = store_sized(_compute_deltas(images), scratch)
        previous = join_dimension(
            _read_previous_summary(warehouse),
            deltas.selecting(*keys, "true AS moves"),
            keys,
        )
        unchanged = previous.filter("moves IS NULL").select(
            *keys, "old.*", "old", "since"
        )
        updated = scratch.store(
            _apply_deltas(deltas.rows.join(previous.filter("moves"), keys, "left"))
        )
        parts = [unchanged, updated.filter("NOT is_doubtful")]
        to_recompute = updated.filter("is_doubtful")
        if (recomputed := _recompute_metrics(transaction, to_recompute)) is not None:
            parts.append(to_recompute.drop(*_METRIC_COLUMNS).join(recomputed, keys))
        summary = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), parts
        )
        _publish(transaction, summary).write()


def _compute_deltas(images: DataFrame) -> DataFrame:
    """Compute count deltas and the earliest added and retracted dates per requisition."""
    return aggregate(
        _with_row_metrics(images),
        list(_KEY),
        batch="max(src_file_date)",
        **{c: f"sum(IF({IS_RETRACTION}, -{c}, {c}))" for c in _COUNT_COLUMNS},
        **{
            f"gained_{c}": f"min({c}) FILTER (WHERE is_final)"
            for c in _MIN_DATE_COLUMNS
        },
        **{
            f"lost_{c}": f"min({c}) FILTER (WHERE {IS_RETRACTION})"
            for c in _MIN_DATE_COLUMNS
        },
    )


def _apply_deltas(deltas: DataFrame) -> DataFrame:
    """Apply deltas to the ``old`` metrics. Set ``is_doubtful`` if a minimum date was retracted."""
    retraction_checks = (
        f"(lost_{c} <= old.{c} AND (gained_{c} <= old.{c}) IS NOT TRUE)"
        for c in _MIN_DATE_COLUMNS
    )
    return deltas.selectExpr(
        *_KEY,
        *(f"coalesce(old.{c}, 0) + {c} AS {c}" for c in _COUNT_COLUMNS),
        *(f"least(old.{c}, gained_{c}) AS {c}" for c in _MIN_DATE_COLUMNS),
        _DAYS_TO_FILL,
        "old",
        "since",
        "batch",
        f"({' OR '.join(retraction_checks)}) IS TRUE AS is_doubtful",
    ).filter("applications > 0")


def _recompute_metrics(
    transaction: Transaction, requisitions: DataFrame
) -> DataFrame | None:
    """Recompute metrics for ``requisitions``, skipping months before their first application."""
    keys = measure_size(requisitions.select(*_KEY))
    if not keys.size:
        return None
    create_date = "job_app_create_date"
    predicates = [f"{create_date} IS NULL", f"{create_date} = {PLACEHOLDER_DATE}"]
    if min_date := requisitions.selectExpr("min(first_application)").first()[0]:
        predicates.append(f"{create_date} >= {literal(min_date)}")
    fact = transaction.warehouse.scan(
        APPLICATIONS.fact, transaction.folders_of(APPLICATIONS.fact)
    )
    pruned = fact.filter(" OR ".join(predicates)).selectExpr(
        "*", f"{fold('job_reqn_id')} AS req_key"
    )
    return summarize_requisitions(
        join_dimension(pruned, keys, list(_KEY), "inner").drop("req_key")
    )


def _read_previous_summary(warehouse: Warehouse) -> DataFrame:
    old_metrics = f"struct({', '.join(_METRIC_COLUMNS)}) AS old"
    return warehouse.read(SUMMARY).selectExpr(
        *_KEY, old_metrics, "last_change_batch AS since"
    )


def _publish(transaction: Transaction, summary: DataFrame) -> Transaction:
    """Stage a summary overwrite; rows with changed metrics get ``batch`` as their last change."""
    transaction.marks[_SUMMARIZED_FOLDERS_KEY] = list(
        transaction.folders_of(APPLICATIONS.fact)
    )
    last_change_expr = f"IF(old <=> struct({', '.join(_METRIC_COLUMNS)}), since, batch) AS last_change_batch"
    return transaction.replace(SUMMARY, summary.selectExpr("*", last_change_expr))
