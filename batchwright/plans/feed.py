"""Feed definitions: how a type of dated text extract maps to a fact table and its lookups."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from batchwright.functions.sql_text import is_in
from batchwright.functions.text import fold
from batchwright.plans.rules import CATEGORY, ParseRule, day_first_where
from batchwright.plans.tables import (
    AUDIT_COLUMNS,
    LINEAGE_COLUMNS,
    Table,
    control_table_for,
)

BATCH_DATE = "source_extracted_date"

# Sort key for extract rows: the highest value is the latest row. Rows that tie are duplicates.
ARRIVAL_ORDER = (BATCH_DATE, "loaded_at", "row_id")

# Data type of the corrections recorded for a quarantined row.
FIXES_TYPE = "array<struct<column_name:string,new_text:string>>"


@dataclass(frozen=True)
class Field:
    """Maps a source extract column to a target fact column through a parse rule."""

    source: str
    target: str
    rule: ParseRule

    @property
    def value(self) -> str:
        """The SQL expression that parses this field from an extract row."""
        return self.rule.read(self.source)

    @property
    def conformed(self) -> str:
        """The column that holds ``value`` in a conformed row."""
        return self.target

    @property
    def target_type(self) -> str:
        return self.rule.data_type


@dataclass(frozen=True)
class Category(Field):
    """A field whose text is a name in a lookup table; the fact table stores that name's id.

    The declaring feed sets the lookup's ``owner`` to its fact table.
    """

    rule: ParseRule = CATEGORY
    lookup: str = field(kw_only=True)
    owner: str | None = field(default=None, kw_only=True)

    @property
    def conformed(self) -> str:
        return self.target.removesuffix("_id") + "_name"

    @property
    def target_type(self) -> str:
        return "bigint"

    @property
    def member_id(self) -> str:
        return f"{self.lookup}_id"

    @property
    def member_name(self) -> str:
        return f"{self.lookup}_name"

    @property
    def table(self) -> Table:
        columns = {
            self.member_id: "bigint",
            self.member_name: "string",
            **AUDIT_COLUMNS,
        }
        return Table(self.lookup, columns, owner=self.owner)


@dataclass(frozen=True)
class Feed:
    """The load configuration for one extract.

    A fact row is identified by ``key`` and the two ``system_columns``. These hold the ids of the
    source system and subsystem, which are registered under ``system_names``. Keys are normalized
    for matching, in a temporary column named ``match_key``. The fact table is partitioned by the
    month of the date column ``aged_by``; choose one for which older rows rarely change.
    """

    extract_name: str
    fact_name: str
    key: Field
    match_key: str
    system_columns: tuple[str, str]
    system_names: tuple[str, str]
    attributes: tuple[Field, ...]
    aged_by: str = "first_batch"

    def __post_init__(self) -> None:
        if self.key.rule.kind != "text" or not self.attributes:
            raise ValueError("a feed needs a text key and at least one attribute")
        extract_columns = [*ARRIVAL_ORDER, *(f.source for f in self.fields)]
        fact_columns = [
            self.match_key,
            *self.key_columns,
            *(f.target for f in self.attributes),
        ]
        for columns in (
            extract_columns,
            fact_columns,
            [c.lookup for c in self.categories],
        ):
            if invalid := {
                c for c in columns if columns.count(c) > 1 or not c.isidentifier()
            }:
                raise ValueError(f"names must be plain and unique: {sorted(invalid)}")
        if (self.attribute_types | LINEAGE_COLUMNS).get(self.aged_by) != "date":
            raise ValueError(f"{self.aged_by} is no date column of {self.fact_name}")
        owned = {
            category: replace(category, owner=self.fact_name)
            for category in self.categories
        }
        object.__setattr__(
            self, "attributes", tuple(owned.get(f, f) for f in self.attributes)
        )

    def reading_day_first(
        self, batches_by_column: Mapping[str, Sequence[date]]
    ) -> "Feed":
        """Return a copy that parses the given date columns day-first in the given batches."""
        date_fields = {f.source: f for f in self.fields_of_kind("date")}
        if unknown := sorted(batches_by_column.keys() - date_fields.keys()):
            raise ValueError(f"not date columns of {self.extract_name}: {unknown}")
        overrides = {
            date_fields[column]: replace(
                date_fields[column], rule=day_first_where(is_in(BATCH_DATE, dates))
            )
            for column, dates in batches_by_column.items()
        }
        return replace(
            self, attributes=tuple(overrides.get(f, f) for f in self.attributes)
        )

    @property
    def fields(self) -> tuple[Field, ...]:
        return (self.key, *self.attributes)

    @property
    def strict_fields(self) -> list[Field]:
        return [f for f in self.fields if f.rule.strict]

    @property
    def categories(self) -> list[Category]:
        return [f for f in self.attributes if isinstance(f, Category)]

    def fields_of_kind(self, *kinds: str) -> list[Field]:
        return [f for f in self.fields if f.rule.kind in kinds]

    def field_from(self, source: str) -> Field:
        return {f.source: f for f in self.fields}[source]

    def category(self, lookup: str) -> Category:
        return {c.lookup: c for c in self.categories}[lookup]

    @property
    def match_value(self) -> str:
        """The SQL expression for an extract row's match key, which is '' if the key is blank."""
        return fold(self.key.value)

    @property
    def key_columns(self) -> list[str]:
        return [self.key.target, *self.system_columns]

    @property
    def attribute_types(self) -> dict[str, str]:
        """The attribute column types in the fact table, with categories as ids."""
        return {f.target: f.target_type for f in self.attributes}

    @property
    def conformed_types(self) -> dict[str, str]:
        """The attribute column types in a conformed row, with categories as names."""
        return {f.conformed: f.rule.data_type for f in self.attributes}

    @property
    def targets(self) -> list[str]:
        """The control names of this feed's target tables, starting with the fact table."""
        return [
            self.fact.control_name,
            *(c.table.control_name for c in self.categories),
        ]

    @cached_property
    def extract(self) -> Table:
        """The staging table: all fields as strings, plus three ingestion metadata columns."""
        raw_columns = {f.source: "string" for f in self.fields}
        columns = {
            "row_id": "bigint",
            **raw_columns,
            BATCH_DATE: "date",
            "loaded_at": "timestamp_ntz",
        }
        search_key = (self.match_key, self.match_value)
        return Table(self.extract_name, columns, BATCH_DATE, search_key=search_key)

    @cached_property
    def landings(self) -> Table:
        """The row count and latest load time of each folder ingested into staging."""
        stats_columns = {
            BATCH_DATE: "date",
            "batch_rows": "bigint",
            "last_loaded_at": "timestamp_ntz",
        }
        columns = {"folder": "string", **stats_columns}
        return Table(f"{self.extract_name}_landings", columns, owner=self.extract_name)

    @cached_property
    def control(self) -> Table:
        return control_table_for(self.fact_name)

    @cached_property
    def fact(self) -> Table:
        columns = {
            self.key.target: self.key.target_type,
            **dict.fromkeys(self.system_columns, "bigint"),
            **self.attribute_types,
            **AUDIT_COLUMNS,
            **LINEAGE_COLUMNS,
        }
        return Table(self.fact_name, columns)

    @cached_property
    def images(self) -> Table:
        """The change log: before and after images of the fact rows changed by each commit."""
        metadata = {"commit_no": "bigint", "src_file_date": "date", "image": "string"}
        columns = {
            **metadata,
            "is_final": "boolean",
            self.match_key: "string",
            **self.fact.columns,
        }
        return Table(f"{self.fact_name}_images", columns, "commit_no", self.fact_name)

    @property
    def release_columns(self) -> dict[str, str]:
        """The columns populated on a quarantined row once a release has processed it."""
        return {self.match_key: "string", "corrections": "int", "outcome": "string"}

    @cached_property
    def quarantine(self) -> Table:
        """Raw rows that a load did not merge, with the rejection reason."""
        error_columns = {
            "reason": "string",
            "bad_columns": "string",
            "quarantined_at": "timestamp_ntz",
        }
        columns = {
            **self.extract.columns,
            **error_columns,
            **self.release_columns,
            "fixes": FIXES_TYPE,
        }
        return Table(
            f"{self.fact_name}_quarantine", columns, BATCH_DATE, self.fact_name
        )
