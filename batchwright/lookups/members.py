"""Members of several lookup tables, combined into a single DataFrame."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row

from batchwright.functions.sql_text import is_in, literal
from batchwright.functions.text import fold
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import (
    Sized,
    join_dimension,
    store_sized,
    total_bytes_expr,
)
from batchwright.plans.feed import Category, Feed
from batchwright.session import broadcast_limit
from batchwright.sources.scratch import Scratch
from batchwright.sources.tables import Tables

NAME_KEY = ["lookup", "name_key"]

# Up to this size (about 60 members), a linear scan of a map literal is faster than a join.
_INLINE_BYTES = 8 * 1024


class Members:
    """Lookup members. ``rows`` has lookup, member_id, member_name and the normalized name_key."""

    def __init__(self, rows: DataFrame, categories: Sequence[Category]):
        self.rows = rows
        self.categories = categories

    @classmethod
    def read(cls, tables: Tables, categories: Sequence[Category]) -> "Members":
        """Read the lookup tables for ``categories`` in a single scan."""
        cases = (
            f"WHEN {c.member_id} IS NOT NULL THEN {literal(c.lookup)}"
            for c in categories
        )
        name_expr = f"coalesce({', '.join(c.member_name for c in categories)})"
        rows = tables.read_together([c.table for c in categories]).selectExpr(
            f"CASE {' '.join(cases)} END AS lookup",
            f"coalesce({', '.join(c.member_id for c in categories)}) AS member_id",
            f"{name_expr} AS member_name",
            f"{fold(name_expr)} AS name_key",
        )
        return cls(rows, categories)

    @cached_property
    def ids(self) -> DataFrame:
        """The member_id for each lookup and name_key. Duplicates resolve to the smallest id."""
        return aggregate(self.rows, NAME_KEY, member_id="min(member_id)")

    @property
    def last_ids(self) -> dict[str, int]:
        """The maximum id per lookup, floored at 0. New members are assigned ids above it."""
        max_ids = {lookup: stats.last_id for lookup, stats in self._totals.items()}
        return {c.lookup: max(max_ids.get(c.lookup, 0), 0) for c in self.categories}

    def sized(self, df: DataFrame) -> Sized:
        """Use the members' size as the size bound for ``df`` (at most one row per member)."""
        return Sized(df, sum(stats.size for stats in self._totals.values()))

    def with_ids(
        self, conformed: DataFrame, scratch: Scratch | None = None
    ) -> DataFrame:
        """Add each category's id, or null if unmatched. Blanks match a blank member, if any."""
        keys = {c.lookup: (fold(c.conformed), c.target) for c in self.categories}
        return self.translate(conformed, self.ids, keys, scratch)

    def with_names(self, fact: DataFrame, folded: bool) -> DataFrame:
        """Add the member name for each category's id, or null if the id has no member."""
        names = self.rows.selectExpr(
            "lookup", "member_id", "name_key" if folded else "member_name"
        )
        keys = {c.lookup: (c.target, c.conformed) for c in self.categories}
        return self.translate(fact, names, keys)

    def translate(
        self,
        rows: DataFrame,
        mapping: DataFrame,
        keys: Mapping[str, tuple[str, str]],
        scratch: Scratch | None = None,
    ) -> DataFrame:
        """Add one column per lookup without dropping or duplicating rows.

        ``mapping`` has three columns (lookup, key, value) and at most one row per member.
        ``keys`` maps each lookup to its join key expression and output column name.
        Lookups with a few dozen members are inlined as map literals; the rest are joined. A lookup
        too large to broadcast is first filtered to the referenced members and materialized, in
        ``scratch`` if provided.
        """
        inline_limit = min(_INLINE_BYTES, broadcast_limit(rows.sparkSession))
        entries = mapping.toDF("lookup", "key", "value")
        to_join = [lookup for lookup in keys if self._size_of(lookup) > inline_limit]
        maps = _build_map_literals(
            entries, [lookup for lookup in keys if lookup not in to_join]
        )
        for lookup in to_join:
            key_expr, column = keys[lookup]
            lookup_df = entries.filter(f"lookup = {literal(lookup)}").drop("lookup")
            dimension = Sized(lookup_df, self._size_of(lookup)).renamed("_key", column)
            keyed = rows.selectExpr("*", f"{key_expr} AS _key")
            if dimension.size > broadcast_limit(rows.sparkSession):
                used_df = dimension.rows.join(
                    keyed.select("_key").distinct(), "_key", "left_semi"
                )
                dimension = store_sized(used_df, scratch)
            rows = join_dimension(keyed, dimension, ["_key"]).drop("_key")
        inline_exprs = (
            f"try_element_at({maps[lookup]}, {key_expr}) AS {column}"
            for lookup, (key_expr, column) in keys.items()
            if lookup in maps
        )
        return rows.selectExpr("*", *inline_exprs)

    def _size_of(self, lookup: str) -> int:
        return self._totals[lookup].size if lookup in self._totals else 0

    @cached_property
    def _totals(self) -> dict[str, Row]:
        agg_exprs = {"last_id": "max(member_id)", "size": total_bytes_expr(self.rows)}
        return {
            row.lookup: row
            for row in aggregate(self.rows, ["lookup"], **agg_exprs).collect()
        }


def with_lookup_ids(
    conformed: DataFrame, tables: Tables, feed: Feed, scratch: Scratch | None = None
) -> DataFrame:
    """Replace the category names in conformed rows with ids from the current lookup tables."""
    if feed.categories:
        conformed = Members.read(tables, feed.categories).with_ids(conformed, scratch)
    return conformed.drop(*(category.conformed for category in feed.categories))


def read_fact_with_names(tables: Tables, feed: Feed, folded: bool = True) -> DataFrame:
    """Read a feed's fact table, replacing lookup ids with member names."""
    return by_name(tables.read(feed.fact), tables, feed, folded)


def by_name(
    rows: DataFrame, tables: Tables, feed: Feed, folded: bool = True
) -> DataFrame:
    """Replace a feed's lookup ids in ``rows`` with member names, preserving column order."""
    name_cols = {category.target: category.conformed for category in feed.categories}
    named_df = (
        Members.read(tables, feed.categories).with_names(rows, folded)
        if name_cols
        else rows
    )
    return named_df.selectExpr(
        *(name_cols.get(column, column) for column in rows.columns)
    )


def _build_map_literals(entries: DataFrame, lookups: Sequence[str]) -> dict[str, str]:
    """Build a SQL map literal for each of ``lookups``, which must be small enough to collect."""
    rows = sorted(entries.filter(is_in("lookup", lookups)).collect()) if lookups else []
    map_type = "map<{key}, {value}>".format(**dict(entries.dtypes))
    maps = {}
    for lookup in lookups:
        pairs = (
            f"{literal(key)}, {literal(value)}"
            for name, key, value in rows
            if name == lookup
        )
        maps[lookup] = f"CAST(map({', '.join(pairs)}) AS {map_type})"
    return maps
