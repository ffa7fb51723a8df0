"""Naive reference implementation of the parse rules and loads, one row and one batch at a time."""

import re
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from pathlib import Path

import pyarrow.parquet as pq

from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.feed import Category
from batchwright.plans.rules import ParseRule
from batchwright.plans.run import TRIAL_RUN

AUDIT_VALUES = {
    "etl_create_datetm": TRIAL_RUN.time,
    "etl_create_emp_login_name": TRIAL_RUN.login,
    "etl_update_datetm": TRIAL_RUN.time,
    "etl_update_emp_login_name": TRIAL_RUN.login,
}


def trim_to_none(text: str | None) -> str | None:
    return (text or "").strip(" ") or None


def normalize_text(text: str | None) -> str:
    return (trim_to_none(text) or "").upper()


def parse_value(rule: ParseRule, raw: str | None):
    text = trim_to_none(raw)
    if text is None:
        return None
    match rule.kind:
        case "text":
            return text[: rule.width]
        case "code":
            return text[: rule.width].ljust(rule.width)
        case "flag":
            return {"YES": 1, "TRUE": 1, "NO": 0, "FALSE": 0}.get(text.upper())
        case "employee":
            digits = (
                text[:-1].rpartition("(")[2]
                if "(" in text and text[-1] == ")"
                else text
            )
            return digits if digits.isascii() and digits.isdigit() else None
        case "integer":
            limit = 2**15 if rule.data_type == "smallint" else 2**31
            is_number = re.fullmatch("[+-]?[0-9]+", text)
            return int(text) if is_number and -limit <= int(text) < limit else None
        case "decimal":
            return _parse_amount(text, Decimal("999999999999999.9999"))
        case "money":
            numeric_text = re.sub("^([+-]?)[$€£¥]", r"\1", text.replace(",", ""))
            return _parse_amount(numeric_text, Decimal("922337203685477.5807"))
        case "date":
            return _parse_date(text)
    return text


def _parse_amount(text: str, limit: Decimal) -> Decimal | None:
    if not re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", text) or not re.search("[0-9]", text):
        return None
    amount = Decimal(text).quantize(
        Decimal("0.0001"), ROUND_HALF_UP, Context(prec=len(text) + 5)
    )
    return amount + 0 if abs(amount) <= limit else None


def _parse_date(text: str) -> date | None:
    date_part, *time_parts = re.split("[ T]", text, maxsplit=1)
    if time_parts:
        time_pattern = (
            r"(?a)(\d\d?):(\d\d)(?::(\d\d)(?:\.\d+)?)?(?:Z|[+-](\d\d):(\d\d))?"
        )
        time_match = re.fullmatch(time_pattern, *time_parts)
        limits = (23, 59, 59, 23, 59)
        if not time_match or any(
            int(n) > limit
            for n, limit in zip(time_match.groups(0), limits, strict=True)
        ):
            return None
    date_patterns = [
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)",
        r"(?P<year>\d{4})(?P<month>\d\d)(?P<day>\d\d)",
        r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})",
    ]
    for pattern in date_patterns:
        if date_match := re.fullmatch(pattern, date_part, re.ASCII):
            try:
                return date(
                    **{
                        part: int(digits)
                        for part, digits in date_match.groupdict().items()
                    }
                )
            except ValueError:
                return None
    return None


def app_key(row: dict) -> str:
    return normalize_text(parse_value(APPLICATIONS.key.rule, row["application_id"]))


def bad_columns(row: dict) -> list[str]:
    return [
        field.source
        for field in APPLICATIONS.strict_fields
        if trim_to_none(row[field.source])
        and parse_value(field.rule, row[field.source]) is None
    ]


def get_latest_valid_rows(rows: list[dict]) -> dict[str, dict]:
    sorted_rows = sorted(
        rows, key=lambda r: (r["source_extracted_date"], r["loaded_at"], r["row_id"])
    )
    return {
        app_key(row): row
        for row in sorted_rows
        if app_key(row) and not bad_columns(row)
    }


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                    prev_costs[j] + (char_a != char_b),
                )
            )
    return costs[-1]


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@dataclass
class LoadOutcome:
    """The result of loading one batch.

    ``lookups`` maps each lookup table that loaded the batch to its (staged, inserted) name counts.
    """

    lookups: dict[str, tuple[int, int]]
    failed_step: str | None = None
    inserted: int = 0
    updated: int = 0


class ModelWarehouse:
    """An in-memory reference model of the job application tables in a directory."""

    def __init__(self, folder: str):
        def read_rows(name: str) -> list[dict]:
            return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()

        self.extract = read_rows("job_app_extract")
        self.fact = read_rows("job_app")
        self.dates = sorted({row["source_extracted_date"] for row in self.extract})
        self.control = {
            (row["target_tbl_name"], row["src_file_date"]): row
            for row in read_rows("etl_control")
            if row["src_tbl_name"] == "JOB_APP_EXTRACT"
        }
        self.lookups = {
            c.lookup: {
                row[c.member_id]: row[c.member_name] for row in read_rows(c.lookup)
            }
            for c in APPLICATIONS.categories
        }
        (system_ids,) = [
            (row["src_sys_id"], row["sub_src_sys_id"])
            for row in read_rows("src_sys_registry")
            if (
                normalize_text(row["src_sys_name"]),
                normalize_text(row["sub_src_sys_name"]),
            )
            == ("RECRUITING SUITE", "NOT APPLICABLE")
        ]
        self.home = dict(zip(APPLICATIONS.system_columns, system_ids, strict=True))

    def batch(self, batch_date: date) -> list[dict]:
        return [
            row for row in self.extract if row["source_extracted_date"] == batch_date
        ]

    def home_rows(self) -> list[dict]:
        return [row for row in self.fact if self.home.items() <= row.items()]

    def member_ids(self, lookup: str) -> dict[str, int]:
        return {
            normalize_text(name): key
            for key, name in sorted(self.lookups[lookup].items(), reverse=True)
        }

    def recorded(self, batch_date: date, column: str):
        return self.control.get(("JOB_APP", batch_date), {}).get(column)

    def pending(self, target: str = "JOB_APP") -> list[date]:
        def is_pending(batch_date: date) -> bool:
            row = self.control.get((target, batch_date))
            if (
                row is None
                or row["reprocess_flag"] == 1
                or row["src_tbl_load_datetm"] is None
            ):
                return True
            return any(
                raw["loaded_at"] > row["src_tbl_load_datetm"]
                for raw in self.batch(batch_date)
            )

        return list(filter(is_pending, self.dates))

    def load_lookup(self, category: Category, batch_date: date) -> tuple[int, int]:
        raw_names = sorted(
            filter(
                None,
                (trim_to_none(row[category.source]) for row in self.batch(batch_date)),
            )
        )
        names = {normalize_text(raw_name): raw_name for raw_name in reversed(raw_names)}
        new_names = sorted(names.keys() - self.member_ids(category.lookup).keys())
        lookup = self.lookups[category.lookup]
        for name in new_names:
            lookup[max([0, *lookup]) + 1] = names[name]
        self._commit(category.lookup.upper(), batch_date)
        return len(names), len(new_names)

    def load(self, batch_date: date, strict: bool) -> LoadOutcome:
        pending_categories = [
            c
            for c in APPLICATIONS.categories
            if batch_date in self.pending(c.lookup.upper())
        ]
        outcome = LoadOutcome(
            {c.lookup: self.load_lookup(c, batch_date) for c in pending_categories}
        )
        rows = self.batch(batch_date)
        source = get_latest_valid_rows(rows)
        if strict and len(source) < len(rows):
            outcome.failed_step = "STAGE" if any(map(bad_columns, rows)) else "MERGE"
        else:
            self.merge(source, outcome)
            self._commit("JOB_APP", batch_date)
        return outcome

    def by_name(self) -> list[dict]:
        rows = [dict(row) for row in self.fact]
        for row in rows:
            for category in APPLICATIONS.categories:
                name = self.lookups[category.lookup].get(row.pop(category.target))
                row[category.conformed] = None if name is None else normalize_text(name)
        return rows

    def merge(self, source: dict[str, dict], outcome: LoadOutcome) -> None:
        def normalize_value(value):
            value = normalize_text(value) if isinstance(value, str) else value
            return None if value in ("", 0, date(1900, 1, 1)) else value

        lookup_ids = {
            category: self.member_ids(category.lookup)
            for category in APPLICATIONS.categories
        }
        existing_by_key: dict[str, list[dict]] = {}
        for row in self.home_rows():
            existing_by_key.setdefault(normalize_text(row["job_app_id"]), []).append(
                row
            )
        for key, raw in source.items():
            values = {
                f.target: parse_value(f.rule, raw[f.source])
                for f in APPLICATIONS.attributes
            }
            values |= {
                c.target: ids.get(normalize_text(raw[c.source]))
                for c, ids in lookup_ids.items()
            }
            if key not in existing_by_key:
                job_app_id = parse_value(APPLICATIONS.key.rule, raw["application_id"])
                self.fact.append(
                    {"job_app_id": job_app_id, **self.home, **values, **AUDIT_VALUES}
                )
                outcome.inserted += 1
            for row in existing_by_key.get(key, []):
                if any(
                    normalize_value(row[name]) != normalize_value(value)
                    for name, value in values.items()
                ):
                    row.update(values, **AUDIT_VALUES)
                    outcome.updated += 1

    def _commit(self, target: str, batch_date: date) -> None:
        row = self.control.setdefault((target, batch_date), {"src_tbl_rec_cnt": 0})
        batch = self.batch(batch_date)
        row.update(
            reprocess_flag=0, src_tbl_load_datetm=max(r["loaded_at"] for r in batch)
        )
        row["target_tbl_load_datetm"] = TRIAL_RUN.time
        if row["src_tbl_rec_cnt"] is not None:
            row["src_tbl_rec_cnt"] += len(batch)
