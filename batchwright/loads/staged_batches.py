"""Conform staged batches once and split them into rows to merge and rows to quarantine."""

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from batchwright.loads.batches import BatchRejected
from batchwright.operators.conform import (
    conform,
    find_key_violations,
    get_rejected_rows,
)
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import Sized, join_dimension, store_sized
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.sources.scratch import Scratch


class StagedBatches:
    """Cast rows in a single pass without a shuffle, preserving the raw text of invalid rows.

    Duplicate keys are then detected from the key column, and only their rows are compared.
    """

    def __init__(self, raw: DataFrame, feed: Feed, scratch: Scratch):
        self._raw = raw
        self._feed = feed
        self._scratch = scratch
        self._batch_key = [feed.match_key, BATCH_DATE]
        observation = Observation()
        observed_df = conform(raw, feed, keep_rejected=True).observe(
            observation,
            F.expr("count(rejected) AS faulty_rows"),
            F.expr("count(bad_columns) AS bad_rows"),
            F.expr("min(concat(bad_columns, ' of row ', row_id)) AS example"),
        )
        self._rows = scratch.store(observed_df)
        self._faults = observation.get
        is_valid = f"{feed.key.target} IS NOT NULL AND bad_columns IS NULL"
        self._good = self._rows.filter(is_valid).drop("rejected", "bad_columns")
        self._repeated = self._repeated_keys()
        self._rivals = self._rows_of_repeated_keys() if self._repeated.size else None

    def reject_bad_values(self) -> None:
        if self._faults["bad_rows"]:
            message_template = "{bad_rows} rows hold bad values, as in {example}"
            raise BatchRejected(message_template.format(**self._faults))

    def reject_unusable_keys(self) -> None:
        key = self._feed.match_key
        if self._faults["faulty_rows"] or self._repeated.size:
            violations_df = find_key_violations(self._rows, key)
            count, example = violations_df.selectExpr("count(*)", f"max({key})").first()
            raise BatchRejected(
                f"{count} keys are blank or repeated, such as {example!r}"
            )

    @property
    def keys(self) -> DataFrame:
        """The match keys of ``latest``, including duplicates. Scans only the key columns."""
        return self._good.select(self._feed.match_key)

    @cached_property
    def latest(self) -> DataFrame:
        """The latest valid, conformed row per key and batch.

        Scans the conformed rows once, or twice if any of the latest rows has an exact duplicate.
        """
        if not self._repeated.size:
            return self._good
        joined_df = join_dimension(self._good, self._repeated, self._batch_key)
        if self._rivals.filter("is_winner AND copies > 1").isEmpty():
            return joined_df.filter("_winner IS NULL OR row_id = _winner").drop(
                "_winner"
            )
        deduplicated_df = joined_df.filter("row_id = _winner").distinct()
        return (
            joined_df.filter("_winner IS NULL").union(deduplicated_df).drop("_winner")
        )

    def set_aside(self) -> DataFrame | None:
        """Return the distinct raw rows to quarantine, with ``reason`` and ``bad_columns``.

        Return None if there are no invalid rows or duplicate keys.
        """
        rejected_df = get_rejected_rows(self._rows, self._feed)
        if not self._repeated.size:
            return rejected_df.distinct() if self._faults["faulty_rows"] else None
        superseded_ids_df = (
            self._rivals.filter("NOT is_winner").selectExpr("row_id").distinct()
        )
        superseded_df = join_dimension(
            self._raw,
            store_sized(superseded_ids_df, self._scratch),
            ["row_id"],
            "inner",
        )
        return rejected_df.unionByName(mark_superseded(superseded_df)).distinct()

    def _repeated_keys(self) -> Sized:
        """Return the keys with multiple valid rows in a batch, each with its latest row id."""
        key_counts_df = aggregate(
            self._good,
            self._batch_key,
            copies="count(*)",
            _winner="max(struct(loaded_at, row_id)).row_id",
        )
        return store_sized(
            key_counts_df.filter("copies > 1").drop("copies"), self._scratch
        )

    def _rows_of_repeated_keys(self) -> DataFrame:
        """Return ``row_id``, ``copies`` and ``is_winner`` for each row with a duplicate key."""
        group_columns = [*self._batch_key, "row_id"]
        duplicates_df = join_dimension(
            self._good.select(*group_columns), self._repeated, self._batch_key, "inner"
        )
        counts_df = aggregate(
            duplicates_df,
            group_columns,
            copies="count(*)",
            is_winner="any(row_id = _winner)",
        )
        return self._scratch.store(counts_df.drop(*self._batch_key))


def mark_superseded(raw: DataFrame) -> DataFrame:
    """Mark valid raw rows for quarantine as superseded by a later row with the same key."""
    return raw.selectExpr("*", "'SUPERSEDED' AS reason", "string(NULL) AS bad_columns")
