"""Batch state and load result types."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from batchwright.plans.feed import Feed


@dataclass(frozen=True)
class Batch:
    """The load state of one extract date for one target. ``reason``, if set, is why it is pending."""

    target_tbl_name: str
    src_file_date: date
    reason: str | None
    batch_rows: int
    last_loaded_at: datetime


class Batches:
    """The states of the staged batches for the fact and lookup tables, oldest first."""

    def __init__(self, feed: Feed, states: Sequence[Batch]):
        ordered = sorted(
            states, key=lambda batch: (batch.src_file_date, batch.target_tbl_name)
        )
        fact_name = feed.fact.control_name
        self.of_all_targets = ordered
        self.of_fact = [
            batch for batch in ordered if batch.target_tbl_name == fact_name
        ]
        self.pending_for_fact = [batch for batch in self.of_fact if batch.reason]
        self.pending_for_lookups = [
            b for b in ordered if b.reason and b.target_tbl_name != fact_name
        ]


@dataclass(frozen=True)
class FactLoadResult:
    """The outcome of a batch load: LOADED with row counts, FAILED with an error, or WAITING."""

    src_file_date: date
    batch_rows: int
    outcome: str
    inserted: int | None = None
    updated: int | None = None
    error: str | None = None


@dataclass(frozen=True)
class LookupLoadResult:
    """A batch's staged and inserted counts for a lookup, and the lookup's max id after the load."""

    lookup: str
    src_file_date: date
    names_staged: int
    names_inserted: int
    last_id: int


class BatchRejected(Exception):
    """Raised when a batch fails validation in a strict load. The fact table is left unchanged."""
