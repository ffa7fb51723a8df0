"""Read-only comparison of a feed's full extract with its fact table."""

from pyspark.sql import DataFrame

from batchwright.functions.comparison import value_differs
from batchwright.functions.sql_text import concat_matching_names
from batchwright.lookups.members import with_lookup_ids
from batchwright.operators import merge
from batchwright.operators.conform import conform, get_latest_valid_rows
from batchwright.operators.control import filter_loaded_rows
from batchwright.operators.grouping import aggregate
from batchwright.operators.source_systems import resolve_home_source
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.plans.tables import SOURCE_REGISTRY
from batchwright.sources.tables import Tables


class MergeComparison:
    """Preview of an extract merge. Lookups are not modified, so unmatched names get a null id."""

    def __init__(self, tables: Tables, feed: Feed):
        self._tables, self._feed = tables, feed
        self._home = resolve_home_source(tables.read(SOURCE_REGISTRY), feed)
        self._extract = tables.read(feed.extract)
        self._conformed = conform(self._extract, feed)
        self._stored = self._home.own_rows(tables.read(feed.fact))

    def change_feed(self) -> DataFrame:
        """Return the keys that a standard merge would INSERT or UPDATE."""
        plan = merge.plan_merge(self._newest(), self._stored, self._feed)
        return merge.change_feed(plan, self._feed, self._home)

    def column_changes(self) -> DataFrame:
        """Return old and new values of changed attributes, including changes to or from null."""
        return merge.column_changes(self._newest(), self._stored, self._feed)

    def key_states(self) -> DataFrame:
        """Return each key's latest row and state: NEW, CHANGED, SAME or ABSENT from the extract."""
        state_expr = """CASE WHEN count(row_id) = 0 THEN 'ABSENT'
                        WHEN any(merge_action = 'INSERT') THEN 'NEW'
                        WHEN any(merge_action = 'UPDATE') THEN 'CHANGED'
                        ELSE 'SAME' END"""
        latest_row_exprs = {
            column: f"max({column})" for column in ("row_id", BATCH_DATE)
        }
        plan = merge.plan_merge(self._newest(), self._stored, self._feed, how="full")
        return aggregate(
            plan, [self._feed.match_key], state=state_expr, **latest_row_exprs
        )

    def batch_counts(self, recency_col: str) -> DataFrame:
        """Count the merge actions each batch would produce if merged on its own now.

        ``stale_updates`` counts the updates that would decrease the value of ``recency_col``.
        """
        source = self._source(self._conformed, per_batch=True)
        key_actions = aggregate(
            merge.plan_merge(source, self._stored, self._feed),
            [self._feed.match_key, BATCH_DATE],
            inserts="any(merge_action <=> 'INSERT')",
            updates="any(merge_action <=> 'UPDATE')",
            goes_back=f"any(merge_action = 'UPDATE' AND {recency_col} < stored_{recency_col})",
        )
        counts = aggregate(
            key_actions,
            [BATCH_DATE],
            staged="count(*)",
            inserted="count_if(inserts)",
            updated="count_if(updates)",
            unchanged="count_if(NOT (inserts OR updates))",
            affected="count_if(inserts OR updates)",
            stale_updates="count_if(goes_back)",
        )
        batches = self._extract.selectExpr(BATCH_DATE).distinct()
        return batches.join(counts, BATCH_DATE, "left").fillna(0)

    def unreflected_rows(self, control: DataFrame) -> DataFrame:
        """Return keys whose latest valid loaded row is not reflected in the fact table.

        ``problem`` is MISSING or DIFFERENT. A key with several stored rows may appear once for each.
        """
        feed = self._feed
        stored_key = f"stored_{self._feed.key.target}"
        source = self._source(filter_loaded_rows(self._conformed, control, feed))
        diff_exprs = {
            column: value_differs(column, f"stored_{column}", data_type)
            for column, data_type in feed.attribute_types.items()
        }
        plan = merge.plan_merge(source, self._stored, feed)
        return plan.filter("merge_action IS NOT NULL").selectExpr(
            f"coalesce({stored_key}, {feed.key.target}) AS {feed.key.target}",
            "row_id",
            BATCH_DATE,
            f"IF({stored_key} IS NULL, 'MISSING', 'DIFFERENT') AS problem",
            f"IF({stored_key} IS NULL, NULL, {concat_matching_names(diff_exprs)}) AS differing_columns",
        )

    def _newest(self) -> DataFrame:
        return self._source(self._conformed)

    def _source(self, conformed: DataFrame, per_batch: bool = False) -> DataFrame:
        latest = get_latest_valid_rows(conformed, self._feed, per_batch)
        return with_lookup_ids(latest, self._tables, self._feed)
