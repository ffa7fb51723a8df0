"""Release corrected rows from quarantine without reloading their batches."""

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import literal
from batchwright.loads.corrections import apply_fixes
from batchwright.lookups.members import with_lookup_ids
from batchwright.merging.change_feed import write_images
from batchwright.merging.upsert import FactMerge
from batchwright.operators.conform import (
    conform,
    filter_valid_rows,
    get_latest_valid_rows,
    replace_columns,
)
from batchwright.operators.control import batch_sizes, select_batches
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import measure_size
from batchwright.plans.feed import ARRIVAL_ORDER, BATCH_DATE, Feed
from batchwright.plans.run import Run
from batchwright.sources.key_search import read_rows_by_keys
from batchwright.sources.scratch import Scratch
from batchwright.sources.warehouse import Warehouse

_ARRIVAL_STRUCT = f"struct({', '.join(ARRIVAL_ORDER)})"


def get_rows_awaiting_correction(quarantine_df: DataFrame) -> DataFrame:
    """Return the quarantined rows that are invalid and have not been released."""
    return quarantine_df.filter(
        "reason != 'SUPERSEDED' AND coalesce(outcome, 'HELD') = 'HELD'"
    )


def release_rows(
    warehouse: Warehouse, feed: Feed, corrections_df: DataFrame, run: Run
) -> None:
    """Apply ``corrections_df`` (row_id, column_name, new_text) and merge rows that become valid.

    Each pending row keeps its original text and gets an ``outcome``: HELD if it is still invalid,
    SUPERSEDED if its key has a later valid or released row, otherwise INSERTED, UPDATED or
    UNCHANGED. The fact table and outcomes are committed atomically. Lookups and control rows are
    not modified.

    Corrections are persisted in ``fixes``, so a held row can be corrected over several calls (the
    latest correction per column applies) and a batch reload uses a released row's corrected values.
    Conflicting corrections to one value in a single call raise an error, as does an unknown column.
    """
    merge = FactMerge(warehouse, feed, run)
    quarantine_df = warehouse.read(feed.quarantine)
    with Scratch(warehouse.spark, "release") as scratch:
        corrected_df = scratch.store(
            _apply_corrections(
                get_rows_awaiting_correction(quarantine_df), corrections_df, feed
            )
        )
        conformed_df = scratch.store(conform(corrected_df, feed))
        latest_df = scratch.store(_filter_latest_per_key(conformed_df, warehouse, feed))
        source_df = with_lookup_ids(latest_df, warehouse, feed, scratch)
        written_images = write_images(
            warehouse, feed, merge.images(source_df, merge.matching(latest_df))
        )
        images_df = warehouse.scan(feed.images, written_images)
        changes_df = scratch.store(
            _get_changed_outcomes(
                corrected_df, conformed_df, latest_df, images_df, feed
            )
        )
        if not (batch_dates := list(batch_sizes(changes_df))):
            return

        joined_df = select_batches(quarantine_df, batch_dates).join(
            changes_df.drop(BATCH_DATE), "row_id", "left"
        )
        update_exprs = {
            c: f"coalesce(new.{c}, {c})" for c in (*feed.release_columns, "fixes")
        }
        transaction = warehouse.transaction().drop_dates(feed.quarantine, batch_dates)
        transaction.append(feed.quarantine, replace_columns(joined_df, update_exprs))
        merge.apply(transaction, written_images)
        transaction.commit()


def _apply_corrections(
    pending_df: DataFrame, corrections_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return corrected rows with their accumulated ``fixes`` and prior release state in ``old``."""
    columns = [field.source for field in feed.fields]
    validated_column_expr = f"""IF(column_name IN ({", ".join(map(literal, columns))}), column_name,
                     raise_error(concat('the extract has no column ', column_name)))"""
    fix_expr = (
        f"struct({validated_column_expr} AS column_name, string(new_text) AS new_text)"
    )
    new_fixes_df = aggregate(
        corrections_df, ["row_id"], given=f"collect_set({fix_expr})"
    )
    retained_fixes_expr = "filter(fixes, fix -> array_contains(given.column_name, fix.column_name) IS NOT TRUE)"
    with_fixes_df = pending_df.join(new_fixes_df, "row_id", "left").selectExpr(
        *feed.extract.columns,
        f"struct({', '.join(feed.release_columns)}, fixes) AS old",
        f"sort_array(concat(coalesce(given, array()), coalesce({retained_fixes_expr}, array()))) AS fixes",
    )
    return apply_fixes(with_fixes_df, feed)


def _filter_latest_per_key(
    conformed_df: DataFrame, warehouse: Warehouse, feed: Feed
) -> DataFrame:
    """Return corrected rows that are the latest for their key, reading only the affected keys."""
    key = feed.match_key
    latest_df = get_latest_valid_rows(conformed_df, feed)
    folders = warehouse.folders_of(feed.extract)
    keys = measure_size(latest_df.select(key))
    staged_df = read_rows_by_keys(warehouse, feed.extract, folders, keys).drop(key)
    released_df = warehouse.read(feed.quarantine).filter("outcome != 'HELD'")
    valid_df = filter_valid_rows(conform(staged_df, feed), feed).select(
        key, *ARRIVAL_ORDER
    )
    max_arrival_df = aggregate(
        valid_df.union(released_df.select(valid_df.columns)),
        [key],
        rival=f"max({_ARRIVAL_STRUCT})",
    )
    is_latest = f"rival IS NULL OR rival < {_ARRIVAL_STRUCT}"
    return latest_df.join(max_arrival_df, key, "left").filter(is_latest).drop("rival")


def _get_changed_outcomes(
    corrected_df: DataFrame,
    conformed_df: DataFrame,
    latest_df: DataFrame,
    images_df: DataFrame,
    feed: Feed,
) -> DataFrame:
    """Return the rows whose release columns changed, with the updated values in ``new``."""
    key = feed.match_key
    actions_df = aggregate(images_df, [key], action="min(image)")
    merged_df = latest_df.join(actions_df, key, "left").selectExpr(
        "row_id", "action", "true AS is_latest"
    )
    outcome_expr = f"""CASE WHEN {key} = '' OR bad_columns IS NOT NULL THEN 'HELD'
                       WHEN is_latest IS NULL THEN 'SUPERSEDED'
                       WHEN action = 'INSERT' THEN 'INSERTED'
                       WHEN action = 'UPDATE_AFTER' THEN 'UPDATED'
                       ELSE 'UNCHANGED' END"""
    new_state_expr = f"struct({key}, size(fixes) AS corrections, {outcome_expr} AS outcome, fixes) AS new"
    return (
        conformed_df.join(corrected_df.select("row_id", "fixes", "old"), "row_id")
        .join(merged_df, "row_id", "left")
        .selectExpr("row_id", BATCH_DATE, "old", new_state_expr)
        .filter("new != old")
    )
