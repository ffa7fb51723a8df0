"""Preserve row corrections across reloads.

Staging keeps every row as received. A quarantine release records its ``fixes`` and ``outcome`` on
the row in the quarantine table. When the batch is reloaded, these are applied to its raw rows
before type casting.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from batchwright.operators.conform import replace_columns
from batchwright.operators.control import select_batches
from batchwright.operators.joins import Sized, join_dimension, measure_size, store_sized
from batchwright.plans.feed import Feed
from batchwright.sources.scratch import Scratch
from batchwright.sources.tables import Tables, prune_folders_by_date


def apply_fixes(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply each row's ``fixes`` to its raw values. Two fixes for the same column are an error."""
    fix_exprs = {
        f.source: f"IF(map_contains_key(_texts, '{f.source}'), _texts['{f.source}'], {f.source})"
        for f in feed.fields
    }
    mapped_df = df.selectExpr("*", "map_from_entries(fixes) AS _texts")
    return replace_columns(mapped_df, fix_exprs).drop("_texts")


class Overlay:
    """The quarantined rows of a set of batches that a release has reviewed and given an outcome."""

    def __init__(self, reviewed: Sized, feed: Feed):
        self._judged, self._feed = reviewed, feed

    @classmethod
    def find(
        cls,
        tables: Tables,
        feed: Feed,
        raw_df: DataFrame,
        dates: Sequence[date],
        scratch: Scratch,
    ) -> "Overlay | None":
        """Build the overlay for the raw rows of ``dates``. A first load returns None without a scan.

        An outcome is discarded if its date was re-ingested and the row is missing or has changed.
        """
        if not (
            folders := prune_folders_by_date(
                feed.quarantine, tables.folders_of(feed.quarantine), dates
            )
        ):
            return None
        quarantined_df = select_batches(tables.scan(feed.quarantine, folders), dates)
        reviewed_df = quarantined_df.filter("outcome IS NOT NULL")
        values_expr = f"array({', '.join(field.source for field in feed.fields)})"
        originals = measure_size(
            reviewed_df.selectExpr("row_id", f"{values_expr} AS _original")
        )
        if not originals.size:
            return None
        unchanged_df = join_dimension(raw_df, originals, ["row_id"], "inner").filter(
            f"array_contains(array(_original), {values_expr})"
        )
        applicable_df = reviewed_df.join(
            unchanged_df.select("row_id").distinct(), "row_id", "semi"
        )
        return cls(store_sized(applicable_df, scratch), feed)

    def applied_to(self, raw_df: DataFrame) -> DataFrame:
        """Apply fixes to released rows, drop superseded rows and leave held rows uncorrected."""
        fixes_expr = "IF(outcome = 'HELD', NULL, fixes) AS fixes"
        outcomes = self._judged.selecting("row_id", "outcome", fixes_expr)
        active_df = join_dimension(raw_df, outcomes, ["row_id"]).filter(
            "NOT outcome <=> 'SUPERSEDED'"
        )
        return apply_fixes(active_df, self._feed).selectExpr(*raw_df.columns)

    def carried_into(self, quarantined_df: DataFrame | None) -> DataFrame:
        """Upsert the reviewed rows, unchanged, into the rows quarantined by the reload."""
        if quarantined_df is None:
            return self._judged.rows
        reviewed_ids = self._judged.selecting("row_id", "true AS _judged")
        flagged_df = join_dimension(quarantined_df, reviewed_ids, ["row_id"])
        return (
            flagged_df.filter("_judged IS NULL")
            .drop("_judged")
            .unionByName(self._judged.rows)
        )
