"""Resolve a feed's source system, whose two IDs are part of every fact row's composite key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from batchwright.functions.sql_text import literal
from batchwright.functions.text import fold
from batchwright.operators.grouping import aggregate
from batchwright.plans.feed import Feed
from batchwright.plans.tables import SOURCE_REGISTRY


class UnknownSourceSystem(Exception):
    """Raised when the feed's system names do not match exactly one registry entry."""


@dataclass(frozen=True)
class HomeSource:
    """The feed's own source system. ``ids`` maps the fact table's two system columns to values."""

    ids: dict[str, int]

    @property
    def columns(self) -> list[str]:
        """Select expressions that add this system's IDs as literal columns."""
        return [f"{literal(value)} AS {column}" for column, value in self.ids.items()]

    def own_rows(self, fact_df: DataFrame) -> DataFrame:
        return fact_df.filter(self.is_own)

    def other_rows(self, fact_df: DataFrame) -> DataFrame:
        return fact_df.filter(f"NOT ({self.is_own})")

    @property
    def is_own(self) -> str:
        """A SQL predicate that matches this system's fact rows."""
        return " AND ".join(
            f"{column} <=> {literal(value)}" for column, value in self.ids.items()
        )


def build_registry(
    id_pairs_df: DataFrame, systems_df: DataFrame, subsystems_df: DataFrame
) -> DataFrame:
    """Build the source registry by joining valid ID pairs to their system and subsystem names."""
    joined_df = id_pairs_df.join(systems_df, "src_sys_id").join(
        subsystems_df, "sub_src_sys_id"
    )
    return joined_df.selectExpr(*SOURCE_REGISTRY.columns)


def resolve_home_source(registry_df: DataFrame, feed: Feed) -> HomeSource:
    """Look up the feed's system by name. Require a unique match, as wrong IDs corrupt keys."""
    matches = (
        registry_df.filter(_is_home(feed))
        .selectExpr("src_sys_id", "sub_src_sys_id")
        .take(2)
    )
    if len(matches) != 1:
        found = "several pairs" if matches else "no pair"
        raise UnknownSourceSystem(f"the registry has {found} named {feed.system_names}")
    return HomeSource(dict(zip(feed.system_columns, matches[0], strict=True)))


def rows_per_system(
    fact_df: DataFrame, registry_df: DataFrame, feed: Feed
) -> DataFrame:
    """Count ``fact_rows`` per registered or used ID pair, flagging the feed's as ``is_home``."""
    join_keys = ["src_sys_id", "sub_src_sys_id"]
    counts_df = aggregate(fact_df, feed.system_columns, fact_rows="count(*)").toDF(
        *join_keys, "fact_rows"
    )
    return registry_df.join(counts_df, join_keys, "full").selectExpr(
        *registry_df.columns,
        f"src_sys_name IS NOT NULL AND {_is_home(feed)} AS is_home",
        "coalesce(fact_rows, 0) AS fact_rows",
    )


def _is_home(feed: Feed) -> str:
    system, subsystem = (fold(literal(name)) for name in feed.system_names)
    return f"{fold('src_sys_name')} = {system} AND {fold('sub_src_sys_name')} = {subsystem}"
