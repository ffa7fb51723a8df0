"""Upsert typed rows into a fact table at a cost that scales with batch size, not table size.

A single scan of the stored keys finds the folders the source can affect. Only those are read in
full, only the source is shuffled, and only folders with changed rows are rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from batchwright.functions.comparison import coalesce_to_default
from batchwright.lookups.members import with_lookup_ids
from batchwright.merging.change_feed import apply_images, write_images
from batchwright.operators.conform import conform, filter_valid_rows
from batchwright.operators.grouping import get_latest_rows
from batchwright.operators.merge import (
    DEFAULT_MERGE_POLICY,
    MergePolicy,
    plan_images,
    plan_merge,
    plan_replay,
)
from batchwright.operators.source_systems import resolve_home_source
from batchwright.plans.feed import ARRIVAL_ORDER, Feed
from batchwright.plans.run import Run
from batchwright.plans.tables import SOURCE_REGISTRY
from batchwright.sources.scratch import Scratch
from batchwright.sources.segments import SegmentedTable
from batchwright.sources.warehouse import Transaction, Warehouse


class FactMerge:
    """A single fact table merge: read ``stored`` rows, write row ``images``, ``apply`` them."""

    def __init__(
        self,
        warehouse: Warehouse,
        feed: Feed,
        run: Run,
        policy: MergePolicy = DEFAULT_MERGE_POLICY,
    ):
        self._feed = feed
        self._run = run
        self._policy = policy
        self._home = resolve_home_source(warehouse.read(SOURCE_REGISTRY), feed)
        self.fact = SegmentedTable(warehouse, feed, self._home)
        self._reached: Sequence[str] | None = None

    def stored(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the stored rows matching ``keys`` for the feed's source system."""
        self._reached = self.fact.own_folders_with(keys)
        return self._home.own_rows(self.fact.read(self._reached))

    def matching(self, keys: DataFrame) -> DataFrame:
        """Like ``stored``, but drop a bucketed table's unmatched rows to avoid sorting them."""
        stored = self.stored(keys)
        key = self._feed.match_key
        return (
            stored.join(self.fact.wanted(keys), key, "semi")
            if self.fact.buckets
            else stored
        )

    def images(
        self, source: DataFrame, stored: DataFrame, replay: bool = False
    ) -> DataFrame:
        """Build row images from one source row per key, or per key and batch with ``replay``."""
        source = self.fact.aligned(source)
        feed = self._feed
        if replay:
            plan = plan_replay(source, stored, feed)
        else:
            plan = plan_merge(source, stored, feed, self._policy)
        return plan_images(plan, feed, self._home, self._run, self._policy)

    def apply(self, transaction: Transaction, image_folders: Sequence[str]) -> None:
        """Stage this merge's ``image_folders`` and the changed fact folders in a transaction."""
        apply_images(transaction, self._feed, self.fact, image_folders, self._reached)


def upsert_extract(
    warehouse: Warehouse,
    feed: Feed,
    run: Run,
    policy: MergePolicy = DEFAULT_MERGE_POLICY,
) -> None:
    """Upsert the latest valid row per key, ordered by ``policy.recency`` if set, then by arrival.

    The lookup and control tables are not modified, so unmatched names get a null id.
    """
    merge = FactMerge(warehouse, feed, run, policy)
    order_by = list(ARRIVAL_ORDER)
    if policy.recency:
        order_by.insert(
            0, coalesce_to_default(policy.recency, feed.attribute_types[policy.recency])
        )
    extract = warehouse.read(feed.extract)
    stored = merge.stored(
        extract.selectExpr(f"{feed.match_value} AS {feed.match_key}").distinct()
    )
    with Scratch(warehouse.spark, "members") as scratch:
        latest = get_latest_rows(
            filter_valid_rows(conform(extract, feed), feed), [feed.match_key], order_by
        )
        source = with_lookup_ids(latest, warehouse, feed, scratch)
        image_folders = write_images(warehouse, feed, merge.images(source, stored))
    if image_folders:
        transaction = warehouse.transaction()
        merge.apply(transaction, image_folders)
        transaction.commit()


def repartition_fact(warehouse: Warehouse, feed: Feed) -> None:
    """Rewrite the fact table with one folder per source system and month. Rows are unchanged."""
    fact = SegmentedTable(
        warehouse, feed, resolve_home_source(warehouse.read(SOURCE_REGISTRY), feed)
    )
    transaction = warehouse.transaction()
    fact.arrange(transaction, warehouse.read(feed.fact))
    transaction.commit()
