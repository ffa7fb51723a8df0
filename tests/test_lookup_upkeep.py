"""Tests for lookup repair and deduplication, checked against the row model."""

from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest

from batchwright.lookups import repair
from batchwright.lookups.members import Members, read_fact_with_names
from batchwright.lookups.queries import cluster_sub_source_names
from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.run import TRIAL_RUN
from batchwright.plans.tables import LINEAGE_COLUMNS
from batchwright.sources.warehouse import open_branch
from tests.support.results import assert_same_rows, collect_dicts
from tests.support.row_model import (
    ModelWarehouse,
    find_connected_components,
    edit_distance,
    normalize_text,
    get_latest_valid_rows,
)

UPDATE_AUDIT_VALUES = {
    "etl_update_datetm": TRIAL_RUN.time,
    "etl_update_emp_login_name": TRIAL_RUN.login,
}


@pytest.fixture
def tables(awkward):
    return awkward


def assert_correct_and_idempotent(job, branch, model):
    """Assert that the fact table matches the model and a rerun returns and commits nothing."""
    assert_same_rows(
        collect_dicts(branch.read(APPLICATIONS.fact).drop(*LINEAGE_COLUMNS)), model.fact
    )
    fact_with_names_df = read_fact_with_names(branch, APPLICATIONS).drop(
        *LINEAGE_COLUMNS
    )
    assert_same_rows(collect_dicts(fact_with_names_df), model.by_name())
    version = branch.version
    assert job(branch, APPLICATIONS, TRIAL_RUN).isEmpty()
    assert branch.version == version


def test_merging_duplicate_members_preserves_all_names(spark, tables):
    model = ModelWarehouse(tables)
    canonical_ids = {lookup: model.member_ids(lookup) for lookup in model.lookups}
    for category in APPLICATIONS.categories:
        for row in model.fact:
            name = model.lookups[category.lookup].get(row[category.target])
            if (
                name is not None
                and canonical_ids[category.lookup][normalize_text(name)]
                != row[category.target]
            ):
                row.update(
                    {
                        category.target: canonical_ids[category.lookup][
                            normalize_text(name)
                        ]
                    }
                    | UPDATE_AUDIT_VALUES
                )

    branch = open_branch(spark, tables)
    repair.merge_twins(branch, APPLICATIONS, TRIAL_RUN)
    assert branch.version == 1
    remaining_df = Members.read(branch, APPLICATIONS.categories).rows.select(
        "lookup", "member_id"
    )
    expected = [
        (lookup, key) for lookup, ids in canonical_ids.items() for key in ids.values()
    ]
    assert sorted(remaining_df.collect()) == sorted(expected)
    assert_correct_and_idempotent(repair.merge_twins, branch, model)


def test_repair_backfills_invalid_ids_from_loaded_rows(spark, tables):
    branch = open_branch(spark, tables)
    repairs = repair.repair_ids(branch, APPLICATIONS, TRIAL_RUN).collect()

    model = ModelWarehouse(tables)
    max_ids = {lookup: max([0, *members]) for lookup, members in model.lookups.items()}
    for lookup, name_key, new_id in {(r.lookup, r.name_key, r.new_id) for r in repairs}:
        if name_key not in model.member_ids(lookup):
            assert new_id > max_ids[lookup] and new_id not in model.lookups[lookup]
            model.lookups[lookup][new_id] = name_key
    watermarks = {
        day: model.recorded(day, "src_tbl_load_datetm") or datetime.min
        for day in model.dates
    }
    loaded_rows = [
        r
        for r in model.extract
        if r["loaded_at"] <= watermarks[r["source_extracted_date"]]
    ]
    latest_by_key = get_latest_valid_rows(loaded_rows)
    expected = []
    for category in APPLICATIONS.categories:
        ids = model.member_ids(category.lookup)
        for row in model.home_rows():
            name = normalize_text(
                latest_by_key.get(normalize_text(row["job_app_id"]), {}).get(
                    category.source
                )
            )
            old_id = row[category.target]
            if name and old_id not in model.lookups[category.lookup]:
                expected.append(
                    (row["job_app_id"], category.lookup, old_id, name, ids[name])
                )
                row.update({category.target: ids[name]} | UPDATE_AUDIT_VALUES)

    assert expected and sorted(repairs) == sorted(expected)
    assert_correct_and_idempotent(repair.repair_ids, branch, model)


def test_clusters_are_connected_components_at_edit_distance_one(spark, tables):
    model = ModelWarehouse(tables)
    counts = Counter(
        normalize_text(row["source_referring_value"]) for row in model.extract
    )
    names = {*counts, *model.member_ids("job_app_sub_src_ref_typ")} - {""}
    candidates = (
        pair for pair in combinations(names, 2) if abs(len(pair[0]) - len(pair[1])) <= 1
    )
    clusters = find_connected_components(
        names, [pair for pair in candidates if edit_distance(*pair) == 1]
    )
    assert sorted(cluster_sub_source_names(spark, tables).collect()) == sorted(
        (
            name,
            counts[name],
            min(cluster, key=lambda other: (-counts[other], other)),
            len(cluster),
        )
        for name, cluster in clusters.items()
    )
