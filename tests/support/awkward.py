"""Generate a small job application warehouse made up mostly of edge cases.

All names and values, including the deliberately malformed ones, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.feed import Category, Field
from tests.support import made_up
from tests.support.made_up import APR, FEB, JAN, JUN, MAR, MAY
from tests.support.row_model import parse_value

BLANKS = [None, None, "", "  "]

# Raw values that do not cause a row to be rejected, by rule kind. Several parse to the same value.
VALID_VALUES = {
    "text": [
        "C1",
        " c1 ",
        "C2",
        "C3",
        "c4",
        "Ærø",
        "a\tb",
        "x" * 49 + " tail",
        "😀" * 600,
        "NULL",
    ],
    "code": ["USD", "usd ", "EURO", "GB", "€"],
    "employee": [
        "42",
        "0042",
        "Pat (42)",
        "Pat (On Leave) (7) ",
        "(7) desk",
        "E-1",
        "٤٢",
        "7\n",
    ],
    "flag": ["Yes", " true", "NO ", "False", "Y", "1", "Yes\t"],
    "integer": ["0", "7", "+007", " -1 ", "32767"],
    "decimal": [
        "0",
        "100",
        "100.00004",
        ".5",
        "5.",
        "-1.23455",
        "999999999999999.9999",
        "600",
    ],
    "money": [
        "$1,234.50",
        "1234.5",
        "-€5",
        "¥-5",
        "0",
        "n/a",
        "(5)",
        "922337203685477.5808",
    ],
    "category": [
        "Known",
        " KNOWN",
        "Twin",
        "new",
        "New ",
        "Nüe",
        "NÜE",
        "Knwon",
        "a  b",
        "\t",
    ],
    "date": [
        "2024-03-10",
        "3/10/2024 2:30",
        "20240310T23:59:59.9-07:00",
        " 2024-02-29 ",
        "2024-03-15",
        "1900-01-01",
        "1899-12-31",
    ],
}

INVALID_VALUES = {
    "integer": ["1.0", "Yes", "1,500", "2147483648"],
    "decimal": ["1,000", "$5", "1e3", "NaN", ".", "999999999999999.99995"],
    "date": [
        "2/30/2024",
        "2024-04",
        "2024-04-10 soon",
        "2024-04-10\n",
        "0000-01-01",
        "2024-4-1",
    ],
}

# The last two keys collide after case normalization and truncation to the column width.
KEYS = [
    *(f"App-{number}" for number in range(40)),
    "é-1",
    "K" * 510 + "a",
    "k" * 510 + "b",
]

# IDs 4, 6 and 7 are unassigned. One lookup table is empty and one has only a negative ID.
LOOKUPS = {
    "job_offr_stat_typ": {
        1: "Known",
        3: "twin ",
        2: "Twin",
        5: " ",
        8: "",
        9: "Unused",
    },
    "reloc_policy_typ": {},
    "dispostn_reasn_typ": {-3: "Known"},
    "job_app_src_ref_typ": {0: "Known", 2: "TWIN", 3: "Twin", 9: "Nue"},
    "job_app_sub_src_ref_typ": {1: "Knows", 2: "Known", 3: "a b", 9: "News"},
    "job_app_src_refrl_typ": {9: "Known"},
    "job_offr_decln_reasn_typ": {1: "Twin", 2: "twin", 9: "nüe"},
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    state_by_key = {
        key: {f.source: _generate_raw_value(rng, f) for f in APPLICATIONS.attributes}
        for key in KEYS
    }
    return {
        "job_app": _generate_stored_rows(rng, state_by_key),
        "job_app_extract": _extract(rng, state_by_key),
        "etl_control": _control(rng),
        "etl_execution_log": _generate_log_events(rng),
        "src_sys_registry": [
            made_up.system(4, 1, " recruiting SUITE", "Not Applicable "),
            made_up.system(4, 2, "Recruiting Suite", "Campus"),
            made_up.system(5, 1, "Recruiting Suite Sandbox", "Not Applicable"),
        ],
        **{lookup: made_up.members(lookup, names) for lookup, names in LOOKUPS.items()},
    }


def _generate_raw_value(rng: Random, field: Field) -> str | None:
    return rng.choice(VALID_VALUES[field.rule.kind] + BLANKS)


def _extract(rng: Random, state_by_key: dict[str, dict]) -> list[dict]:
    """Generate six monthly extract batches.

    Three are clean, one has blank and duplicate keys, one has only invalid rows, and one
    combines all of these cases.
    """
    rows: list[dict] = []

    def add_row(batch_date: date, key: str | None, **overrides: str) -> None:
        state = state_by_key.get(key, state_by_key["App-0"])
        for field in rng.sample(APPLICATIONS.attributes, rng.choice([0, 0, 1, 1, 4])):
            state[field.source] = _generate_raw_value(rng, field)
        raw_key = key and rng.choice([key, key.upper(), f" {key.lower()} "])
        row = made_up.make_extract_row(
            1000 - len(rows), batch_date, application_id=raw_key, **state | overrides
        )
        # In the March batch, 215.5 hours lands in New York's DST gap (02:30 on March 10).
        row["loaded_at"] += timedelta(hours=rng.choice([0, 0, 0, -1, 23, 23.01, 215.5]))
        rows.append(row)

    def sample_invalid_values() -> dict[str, str]:
        fields = rng.sample(APPLICATIONS.strict_fields, rng.randint(1, 3))
        return {
            field.source: rng.choice(INVALID_VALUES[field.rule.kind])
            for field in fields
        }

    for batch_date in (JAN, FEB, MAR):
        for key in rng.sample(KEYS[:-1], 30):
            add_row(batch_date, key)
    for key in rng.choices([*KEYS, *BLANKS], k=50):
        add_row(APR, key)
    for key in KEYS[:3]:
        add_row(MAY, key, rar_status="Only In May", **sample_invalid_values())
    for key in rng.choices([*KEYS, *BLANKS], k=60) + ["App-1"] * 40:
        add_row(JUN, key, **(sample_invalid_values() if rng.random() < 0.3 else {}))
    rows += rng.choices(rows[90:], k=20) + [rows[-1]] * 40
    rng.shuffle(rows)
    return rows


def _generate_stored_rows(rng: Random, state_by_key: dict[str, dict]) -> list[dict]:
    """Generate existing fact rows from the initial state of each key.

    Some keys are duplicated with different case and padding, and most also appear under other
    source systems.
    """
    placeholders = {"string": "", "date": date(1900, 1, 1), "decimal(19,4)": Decimal(0)}

    def to_stored_value(field: Field, text: str | None):
        value = parse_value(field.rule, text)
        if isinstance(field, Category):
            names = LOOKUPS[field.lookup]
            ids = [
                i
                for i, name in names.items()
                if name.strip().upper() == (value or "").upper()
            ]
            if 9 in names and rng.random() < 0.15:
                return rng.choice([4, 6, *names])
            return min(ids, default=None)
        if value is None and rng.random() < 0.05:
            return placeholders.get(field.target_type, 0)
        return value

    row_keys = [(key, key[:510], 4, 1) for key in KEYS[10:-1]]
    row_keys += [(key, f" {key.upper()}", 4, 1) for key in KEYS[10:15]] + [
        ("App-0", " ", 4, 1)
    ]
    row_keys += [
        (key, key, *system_ids) for key in KEYS[:40] for system_ids in [(4, 2), (9, 9)]
    ]
    rows = [
        {
            **dict(zip(APPLICATIONS.key_columns, stored_key, strict=True)),
            **{
                f.target: to_stored_value(f, state_by_key[key][f.source])
                for f in APPLICATIONS.attributes
            },
            **made_up.OLD_AUDIT_VALUES,
        }
        for key, *stored_key in row_keys
    ]
    outlier_boundary_amounts = ["19.9999", 20, 100, 100, 500, "500.0001"]
    for row, amount in zip(reversed(rows), outlier_boundary_amounts, strict=False):
        row.update(
            job_code=rng.choice(["Peer", " peer"]), job_offr_sal_currn_code="GB "
        )
        row["job_offr_base_amt_local"] = Decimal(amount)
    return rows


def _control(rng: Random) -> list[dict]:
    """Generate control table rows.

    For the fact table, January is loaded, and March and April are flagged for reprocessing.
    Each lookup table gets a random load state for four of the six months.
    """
    source = "JOB_APP_EXTRACT"
    high_watermark = datetime(2024, 6, 30)
    rows = [
        made_up.make_control_row(
            "JOB_APP", source, JAN, src_tbl_load_datetm=high_watermark
        ),
        made_up.make_control_row(
            "JOB_APP", source, MAR, reprocess_flag=1, src_tbl_rec_cnt=None
        ),
        made_up.make_control_row(
            "JOB_APP", source, APR, reprocess_flag=1, src_tbl_load_datetm=None
        ),
        made_up.make_control_row(
            "JOB_APP", source, date(2023, 12, 1), reprocess_flag=1
        ),
        made_up.make_control_row("JOB_APP", "OTHER_SOURCE", FEB),
        made_up.make_control_row("job_app", source, FEB),
        made_up.make_control_row("A", "B", date(2024, 8, 1), src_tbl_load_datetm=None),
    ]
    for target in APPLICATIONS.targets[1:]:
        for batch_date in rng.sample([JAN, FEB, MAR, APR, MAY, JUN], 4):
            overrides = {
                "src_tbl_load_datetm": rng.choice(
                    [high_watermark, high_watermark, None]
                ),
                "src_tbl_rec_cnt": rng.choice([None, 0, 30, 60, 61]),
                "reprocess_flag": rng.choice([0, 0, None, 1, 2]),
            }
            rows.append(
                made_up.make_control_row(target, source, batch_date, **overrides)
            )
    return rows


def _generate_log_events(rng: Random) -> list[dict]:
    """Generate unordered log events with many tied timestamps and gaps of exactly 15 minutes."""
    return [
        made_up.make_log_event(
            log_id,
            rng.choice(
                ["START", "START", "START", "END", "END", "ERROR", "FAILED", "NOTE"]
            ),
            datetime(2024, 3, 10, 1, microsecond=rng.choice([0, 0, 1]))
            + timedelta(minutes=5 * rng.randrange(40)),
            task_name=rng.choice(
                ["LOAD_JOB_APP", "LOAD_JOB_APP", "load_job_app", "LOAD_A"]
            ),
            src_file_date=rng.choice([JAN, JAN, FEB, None]),
            event_step=rng.choice(["LOAD", "LOAD", "STAGE", "MERGE"]),
            message=rng.choice([None, "first", "second"]),
            records_affected=rng.choice([None, -1, 0, 500]),
            records_inserted=rng.choice([None, 0, 5]),
            records_updated=rng.choice([None, 0, 7]),
        )
        for log_id in rng.sample(range(5000), 500)
    ]
