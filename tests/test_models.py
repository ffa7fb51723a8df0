"""Tests for model accuracy on held-out data and robustness to degenerate input."""

import math
from datetime import date, datetime, timedelta
from random import Random
from statistics import mean

import pytest

from batchwright.models import offer_acceptance, queries
from batchwright.plans.applications import APPLICATIONS
from batchwright.sources.warehouse import open_branch, open_tables
from tests.support import made_up
from tests.support.made_up import (
    FEB,
    JAN,
    MAR,
    make_log_event,
    make_extract_row,
    write_tables,
)
from tests.support.row_model import ModelWarehouse


@pytest.fixture
def larger_sample(test_data):
    return str(test_data / "sf0.01")


def test_offer_acceptance_meets_auc_threshold(spark, larger_sample):
    rows = queries.predict_offer_acceptance(spark, larger_sample).collect()
    sent_dates = [
        row["job_offr_sent_date"] for row in ModelWarehouse(larger_sample).fact
    ]
    assert len(rows) == sum(
        day >= date(2023, 12, 1) for day in filter(None, sent_dates)
    )
    accepted, declined = (
        [r.probability for r in rows if r.accepted == label] for label in (1, 0)
    )
    assert mean((a > d) + (a == d) / 2 for a in accepted for d in declined) >= 0.7


def test_saved_model_scores_edge_case_offers_without_target_leakage(spark, awkward):
    branch = open_branch(spark, awkward)
    offers_df = offer_acceptance.label_offers(branch.read(APPLICATIONS.fact))
    with pytest.raises(LookupError):
        offer_acceptance.score(branch, offers_df)
    offer_acceptance.train(branch, offers_df.filter("accepted = 1"))

    leakage_patterns = (
        "accpt",
        "accepted",
        "decln",
        "rescind",
        "update",
        "stat_typ",
        "dispostn",
        "etl_",
    )
    unlabeled_df = offers_df.drop(
        *(c for c in offers_df.columns if any(p in c for p in leakage_patterns))
    )
    predictions = offer_acceptance.score(
        open_tables(spark, branch.root.path), unlabeled_df
    ).collect()
    assert len(predictions) == offers_df.count()
    assert all(0 < row.probability < 1 for row in predictions)


def test_source_type_inference_meets_accuracy_threshold_on_new_names(
    spark, larger_sample
):
    rows = queries.infer_source_type(spark, larger_sample).collect()
    assert (
        mean(row.predicted_type == row.stated_type for row in rows if row.stated_type)
        >= 0.7
    )
    assert all(row.predicted_type and 0 <= row.confidence <= 1 for row in rows)


@pytest.mark.parametrize(
    ("taught", "suggestion"), [(" campus", ("CAMPUS", 0.25)), (" ", (None, None))]
)
def test_source_type_inference_with_one_or_no_training_labels(
    spark, tmp_path, taught, suggestion
):
    records = [
        (JAN, "Old", taught),
        (MAR, "OLD ", None),
        (FEB, "new", "b"),
        (MAR, "New", "a"),
    ]
    rows = [
        make_extract_row(
            row_id, day, source_referring_value=name, source_reference_type=stated_type
        )
        for row_id, (day, name, stated_type) in enumerate(records)
    ]
    tables = write_tables(tmp_path, job_app_extract=rows)
    assert queries.infer_source_type(spark, tables).collect() == [
        ("NEW", "A", *suggestion)
    ]


def test_most_staging_times_are_predicted_within_thirty_percent(spark, larger_sample):
    rows = queries.predict_staging_time(spark, larger_sample).collect()
    assert (
        mean(abs(row.predicted_seconds / row.actual_seconds - 1) <= 0.3 for row in rows)
        >= 0.65
    )


def test_staging_time_is_predicted_without_any_history(spark, tmp_path):
    def make_event(log_id, name, second, rows=0):
        timestamp = datetime(2024, 5, 1, second=second)
        return make_log_event(
            log_id, name, timestamp, event_step="STAGE", records_affected=rows
        )

    zero_duration = [make_event(1, "START", 0), make_event(2, "END", 0)]
    missing_count = [make_event(3, "START", 1), make_event(4, "END", 2, rows=None)]
    restarted = [
        make_event(5, "START", 3),
        make_event(6, "START", 4),
        make_event(7, "END", 6),
    ]
    tables = write_tables(
        tmp_path, etl_execution_log=zero_duration + missing_count + restarted
    )
    (row,) = queries.predict_staging_time(spark, tables).collect()
    assert row[:4] == (6, "LOAD_ORDERS", 0, 2.0)
    assert 0 < row.predicted_seconds < math.inf


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    rng = Random(5)
    control_rows = [made_up.make_control_row("YOUNG", "FEED", JAN, src_tbl_rec_cnt=0)]
    log_events = []
    for offset in range(60):
        day = JAN + timedelta(days=offset)
        row_count = {10: 300, 20: 90_000}.get(offset, rng.randint(8000, 12_000))
        arrived_at = made_up.arrival(day) + timedelta(
            hours=40 if offset == 30 else rng.random()
        )
        update_count = 1000 if offset == 40 else rng.randint(250, 350)
        run_count = 3 if offset == 50 else 1
        load_stats = {
            "src_tbl_rec_cnt": row_count * run_count,
            "src_tbl_load_datetm": arrived_at,
        }
        null_overrides = dict.fromkeys(load_stats) if offset == 55 else {}
        control_rows.append(
            made_up.make_control_row(
                "ORDERS", "FEED", day, **load_stats | null_overrides
            )
        )
        counts = {
            "records_inserted": 1000 - update_count,
            "records_updated": update_count,
        }
        for name in ["START", "END"] * run_count:
            log_events.append(
                make_log_event(
                    len(log_events), name, arrived_at, src_file_date=day, **counts
                )
            )

    tables = write_tables(
        tmp_path, etl_control=control_rows, etl_execution_log=log_events
    )
    loads = queries.detect_abnormal_loads(spark, tables).collect()
    assert len(loads) == len(control_rows)
    assert [row.target_tbl_name for row in loads if row.is_abnormal is None] == [
        "YOUNG"
    ]
    assert {
        (row.src_file_date - JAN).days: row.reasons for row in loads if row.is_abnormal
    } == {
        10: "LOW_VOLUME",
        20: "HIGH_VOLUME",
        30: "LATE_ARRIVAL",
        40: "MANY_UPDATES",
    }
