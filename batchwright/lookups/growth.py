"""Find names missing from lookup tables and insert them with stable surrogate keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import literal
from batchwright.functions.text import fold, is_filled
from batchwright.lookups.members import NAME_KEY, Members
from batchwright.operators.grouping import aggregate, value_counts
from batchwright.operators.ordered import with_running_aggregates, sum_before
from batchwright.operators.partitions import coalesce_if_tiny
from batchwright.plans.feed import BATCH_DATE, Category
from batchwright.plans.run import Run
from batchwright.sources.scratch import Scratch
from batchwright.sources.warehouse import Warehouse


def extract_category_names(
    extract_df: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Return the non-blank names for all ``categories`` in a single scan of the extract.

    The columns are lookup, the batch date, name_key, spelling (trimmed) and row_count. Values are
    counted before trimming, so the same spelling may appear in several rows.
    """
    counts_df = value_counts(
        extract_df, [BATCH_DATE], {c.lookup: c.source for c in categories}, "lookup"
    )
    return counts_df.filter(is_filled("value")).selectExpr(
        "lookup",
        BATCH_DATE,
        f"{fold('value')} AS name_key",
        "trim(value) AS spelling",
        "row_count",
    )


def find_first_occurrences(names: DataFrame, members: Members) -> DataFrame:
    """Aggregate the output of ``extract_category_names`` to one row per lookup and name_key.

    Each row has the name's ``row_count``, the batches containing it, its first batch, its minimum
    spelling in that batch as ``member_name``, and whether it ``is_new`` to the lookup.
    """
    occurrences_df = aggregate(
        names,
        NAME_KEY,
        # If the counts were unused, Spark would optimize them away and sort every raw value.
        row_count="sum(row_count)",
        earliest=f"min(struct({BATCH_DATE} AS first_batch, spelling AS member_name))",
        batches=f"collect_set({BATCH_DATE})",
    )
    return occurrences_df.join(members.ids.hint("merge"), NAME_KEY, "left").selectExpr(
        *NAME_KEY, "row_count", "earliest.*", "batches", "member_id IS NULL AS is_new"
    )


def assign_new_ids(
    occurrences_df: DataFrame,
    last_ids: Mapping[str, int],
    max_new_names: int | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Assign consecutive ids to each lookup's new names, ordered by first batch and then name.

    The ids are deterministic: they do not depend on row order, partitioning or task retries.
    """
    numbered_df = with_running_aggregates(
        occurrences_df.filter("is_new").selectExpr(
            *NAME_KEY, "first_batch", "member_name"
        ),
        ["lookup"],
        ["first_batch", "name_key"],
        largest_group=max_new_names,
        scratch=scratch,
        earlier=sum_before("1"),
    )
    id_offsets = ", ".join(
        f"{literal(lookup)}, {literal(last_id)}" for lookup, last_id in last_ids.items()
    )
    member_id_expr = f"map({id_offsets})[lookup] + earlier + 1 AS member_id"
    return numbered_df.selectExpr("* EXCEPT (earlier)", member_id_expr)


@dataclass(frozen=True)
class NameCounts:
    """Counts of distinct names staged and inserted for one lookup and batch."""

    staged: int = 0
    inserted: int = 0


class StagedNames:
    """Materialized ``extract_category_names`` output, matched to lookups and ready to insert."""

    def __init__(self, names: DataFrame, members: Members):
        names, existing_df = coalesce_if_tiny(names, members.rows)
        self._categories = members.categories
        self._sightings = find_first_occurrences(
            names, Members(existing_df, members.categories)
        )
        batch_names_df = self._sightings.selectExpr(
            "*", "explode(batches) AS batch"
        ).selectExpr(
            "lookup",
            "batch",
            "is_new AND batch = first_batch AS is_added",
            "0L AS member_id",
        )
        # Union in existing members with a null batch so the same Spark job finds their maximum ids.
        totals = aggregate(
            batch_names_df.union(
                existing_df.selectExpr("lookup", "NULL", "false", "member_id")
            ),
            ["lookup", "batch"],
            staged="count(*)",
            inserted="count_if(is_added)",
            last_id="greatest(max(member_id), 0)",
        ).collect()
        self._counts = {
            (row.lookup, row.batch): NameCounts(row.staged, row.inserted)
            for row in totals
            if row.batch
        }
        self._last_ids = {category.lookup: 0 for category in members.categories}
        self._last_ids |= {row.lookup: row.last_id for row in totals if not row.batch}

    def counts(self, lookup: str, batch_date: date) -> NameCounts:
        return self._counts.get((lookup, batch_date), NameCounts())

    def last_id(self, lookup: str, batch_date: date) -> int:
        """Return the lookup's maximum id after loading all batches through ``batch_date``."""
        return self._last_ids[lookup] + self._gain(lookup, until=batch_date)

    @property
    def growing(self) -> list[Category]:
        """The categories with new names to insert into their lookups."""
        return [c for c in self._categories if self._gain(c.lookup, until=date.max)]

    def new_members(self, category: Category, run: Run, scratch: Scratch) -> DataFrame:
        """Return the rows to append to a lookup. Existing rows are never rewritten or changed."""
        occurrences_df = self._sightings.filter(f"lookup = {literal(category.lookup)}")
        new_name_count = self._gain(category.lookup, until=date.max)
        return assign_new_ids(
            occurrences_df, self._last_ids, new_name_count, scratch
        ).selectExpr(
            f"member_id AS {category.member_id}",
            f"member_name AS {category.member_name}",
            *(f"{value} AS {column}" for column, value in run.stamp.items()),
        )

    def _gain(self, lookup: str, until: date) -> int:
        return sum(
            counts.inserted
            for (batch_lookup, batch_date), counts in self._counts.items()
            if batch_lookup == lookup and batch_date <= until
        )


def add_unseen_names(
    warehouse: Warehouse, names: DataFrame, categories: Sequence[Category], run: Run
) -> None:
    """Idempotently insert the new names from ``extract_category_names`` in a single commit."""
    with Scratch(warehouse.spark, "names") as scratch:
        transaction = warehouse.transaction()
        staged = StagedNames(scratch.store(names), Members.read(warehouse, categories))
        for category in staged.growing:
            transaction.append(
                category.table, staged.new_members(category, run, scratch)
            )
        transaction.commit()
