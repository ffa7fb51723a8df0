"""Loads compile operators over full-width fact rows separately, without whole-stage codegen."""

import re

from batchwright.plans.applications import APPLICATIONS
from batchwright.plans.run import TRIAL_RUN
from batchwright.reports.requisitions import SUMMARY, load_with_summary
from tests.support.executed import executed_plans
from tests.support.made_up import JAN, make_extract_row, create_warehouse
from tests.support.results import values


def test_merge_in_load_with_summary_skips_whole_stage_codegen(spark, tmp_path):
    fact_rows = [dict(zip(APPLICATIONS.key_columns, ("a", 4, 1), strict=True))]
    extract_rows = [make_extract_row(1, JAN, application_id="a", req_id="r")]
    warehouse = create_warehouse(
        spark, tmp_path, APPLICATIONS, job_app=fact_rows, job_app_extract=extract_rows
    )
    with executed_plans(spark) as plans:
        load_with_summary(warehouse, TRIAL_RUN)
    (merge_plan,) = [plan for plan in plans if "merge_action" in plan]
    assert re.search(r"CollectMetrics \(\d+\)\s+\+- Project", merge_plan)
    assert values(warehouse.read(SUMMARY), "req_key", "applications") == [("R", 1)]
