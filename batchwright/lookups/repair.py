"""Jobs that repair lookup ids in a fact table. Repaired rows get the run's update audit values."""

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import literal, stack
from batchwright.functions.text import fold
from batchwright.lookups.audit import find_duplicate_members
from batchwright.lookups.growth import add_unseen_names
from batchwright.lookups.members import NAME_KEY, Members
from batchwright.merging.change_feed import apply_images, write_images
from batchwright.operators.conform import conform, filter_valid_rows
from batchwright.operators.control import filter_loaded_rows
from batchwright.operators.grouping import aggregate, get_latest_rows
from batchwright.operators.images import build_update_images
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.operators.merge import join_on_match_key
from batchwright.operators.source_systems import HomeSource, resolve_home_source
from batchwright.plans.feed import ARRIVAL_ORDER, BATCH_DATE, Feed
from batchwright.plans.run import Run
from batchwright.plans.tables import CONTROL, SOURCE_REGISTRY
from batchwright.sources.scratch import materialize
from batchwright.sources.segments import SegmentedTable
from batchwright.sources.warehouse import Transaction, Warehouse


def merge_twins(warehouse: Warehouse, feed: Feed, run: Run) -> DataFrame:
    """Deduplicate members to the smallest id per name, remap fact rows and return the changed ids.

    The fact and lookup tables are committed atomically, so readers never see a deleted member's id.
    """
    members = Members.read(warehouse, feed.categories)
    duplicates = materialize(find_duplicate_members(members))
    new_id_cols = _new_id_columns(feed)
    keys = {c.lookup: (c.target, new_id_cols[c.target]) for c in feed.categories}
    fact = members.translate(warehouse.read(feed.fact), duplicates, keys)

    if affected := [
        row.lookup for row in duplicates.selectExpr("lookup").distinct().collect()
    ]:
        transaction = _stage_id_updates(warehouse, feed, fact, run)
        for category in map(feed.category, affected):
            dup_ids = duplicates.filter(f"lookup = {literal(category.lookup)}")
            dup_ids = dup_ids.selectExpr(f"member_id AS {category.member_id}")
            deduped = warehouse.read(category.table).join(
                dup_ids, category.member_id, "left_anti"
            )
            transaction.replace(category.table, deduped)
        transaction.commit()

    id_exprs = [
        (literal(c.lookup), c.target, new_id_cols[c.target]) for c in feed.categories
    ]
    changes = fact.selectExpr(
        *feed.key_columns, stack(["lookup", "old_id", "new_id"], id_exprs)
    )
    return changes.filter("new_id IS NOT NULL")


def repair_ids(warehouse: Warehouse, feed: Feed, run: Run) -> DataFrame:
    """Backfill null and dangling ids from previously loaded extract rows; return the repairs.

    Missing members are committed first, so a failure between commits creates no dangling ids.
    """
    key = feed.key.target
    home = resolve_home_source(warehouse.read(SOURCE_REGISTRY), feed)
    unresolved = store_sized(_find_unresolved_ids(warehouse, feed, home))
    add_unseen_names(warehouse, unresolved.rows, feed.categories, run)

    members = Members.read(warehouse, feed.categories)
    repairs = join_dimension(
        unresolved.rows, members.sized(members.ids), NAME_KEY
    ).selectExpr(key, "lookup", "old_id", "name_key", "member_id AS new_id")
    if unresolved.size:
        new_id_cols = _new_id_columns(feed)
        pivot = {
            new_id_cols[
                c.target
            ]: f"max(new_id) FILTER (WHERE lookup = {literal(c.lookup)})"
            for c in feed.categories
        }
        to_update = home.own_rows(warehouse.read(feed.fact)).join(
            aggregate(repairs, [key], **pivot), key
        )
        _stage_id_updates(warehouse, feed, to_update, run, home).commit()
    return repairs


def _find_unresolved_ids(
    warehouse: Warehouse, feed: Feed, home: HomeSource
) -> DataFrame:
    """Return stored ids with no matching member, each with the name from its latest loaded row."""
    loaded = filter_loaded_rows(
        conform(warehouse.read(feed.extract), feed), warehouse.read(CONTROL), feed
    )
    names = filter_valid_rows(loaded, feed).selectExpr(
        feed.match_key, *ARRIVAL_ORDER, *(c.conformed for c in feed.categories)
    )
    members = Members.read(warehouse, feed.categories)
    stored = members.with_names(home.own_rows(warehouse.read(feed.fact)), folded=False)
    joined = join_on_match_key(
        get_latest_rows(names, [feed.match_key], ARRIVAL_ORDER), stored, feed, "inner"
    )
    lookup_exprs = [
        (literal(c.lookup), f"stored_{c.target}", f"stored_{c.conformed}", c.conformed)
        for c in feed.categories
    ]
    return (
        joined.selectExpr(
            f"stored_{feed.key.target} AS {feed.key.target}",
            BATCH_DATE,
            stack(["lookup", "old_id", "old_name", "spelling"], lookup_exprs),
        )
        .filter("old_name IS NULL AND spelling IS NOT NULL")
        .selectExpr(
            "* EXCEPT (old_name)", f"{fold('spelling')} AS name_key", "1 AS row_count"
        )
    )


def _new_id_columns(feed: Feed) -> dict[str, str]:
    return {category.target: f"_new_{category.target}" for category in feed.categories}


def _stage_id_updates(
    warehouse: Warehouse,
    feed: Feed,
    fact: DataFrame,
    run: Run,
    home: HomeSource | None = None,
) -> Transaction:
    """Return an uncommitted transaction that applies the non-null new-id values in ``fact``."""
    new_id_cols = _new_id_columns(feed)
    id_exprs = {
        column: f"coalesce({new_col}, {column})"
        for column, new_col in new_id_cols.items()
    }
    to_update = fact.filter(f"coalesce({', '.join(new_id_cols.values())}) IS NOT NULL")
    image_folders = write_images(
        warehouse,
        feed,
        build_update_images(to_update, id_exprs | run.update_stamp, feed),
    )
    transaction = warehouse.transaction()
    apply_images(
        transaction, feed, SegmentedTable(warehouse, feed, home), image_folders
    )
    return transaction
