"""Job application feed definitions for the recruiting warehouse."""

from dataclasses import replace

from batchwright.plans.feed import Category, Feed, Field
from batchwright.plans.rules import (
    DATE,
    DECIMAL,
    EMPLOYEE,
    FLAG,
    MONEY,
    code,
    integer,
    text,
)

# Source-to-target mappings (extract column, fact column, rule), in both tables' column order.
APPLICATIONS = Feed(
    extract_name="job_app_extract",
    fact_name="job_app",
    key=Field("application_id", "job_app_id", text(510)),
    match_key="app_key",
    system_columns=("job_app_src_sys_id", "job_app_sub_src_sys_id"),
    system_names=("Recruiting Suite", "Not Applicable"),
    attributes=(
        Field("candidate_id", "cand_id", text(510)),
        Field("req_id", "job_reqn_id", text(100)),
        Field("job_profile_id", "job_code", text(50)),
        Field("created_date_time", "job_app_create_date", DATE),
        Field("modified_date_time", "job_app_update_date", DATE),
        Field("offer_sent_date", "job_offr_sent_date", DATE),
        Field("offer_extended_date", "job_offr_extend_date", DATE),
        Field("offer_accept_date", "job_offr_accpt_date", DATE),
        Field("offer_decline_date", "job_offr_decln_date", DATE),
        Field("date_rescinded", "job_offr_rescind_date", DATE),
        Field("expected_start_date", "expect_start_date", DATE),
        Field("reports_to_manager", "mgr_emp_id", EMPLOYEE),
        Field("referred_by", "refrl_emp_id", EMPLOYEE),
        Category("rar_status", "job_offr_stat_typ_id", lookup="job_offr_stat_typ"),
        Category(
            "relocation_policy",
            "job_reqn_reloc_policy_typ_id",
            lookup="reloc_policy_typ",
        ),
        Category(
            "disposition_reason",
            "job_app_dispostn_reasn_typ_id",
            lookup="dispostn_reasn_typ",
        ),
        Category(
            "source_reference_type",
            "job_app_src_ref_typ_id",
            lookup="job_app_src_ref_typ",
        ),
        Category(
            "source_referring_value",
            "job_app_sub_src_ref_typ_id",
            lookup="job_app_sub_src_ref_typ",
        ),
        Category(
            "src_avenue_type",
            "job_app_src_refrl_typ_id",
            lookup="job_app_src_refrl_typ",
        ),
        Category(
            "offer_decline_reason",
            "job_offr_decln_reasn_typ_id",
            lookup="job_offr_decln_reasn_typ",
        ),
        Field("salary_currency_code", "job_reqn_sal_currn_code", code(3)),
        Field("offer_currency", "job_offr_sal_currn_code", code(3)),
        Field("eu_work_eligibility", "eu_wrk_elig_flag", FLAG),
        Field("immigration_required", "immi_req_flag", FLAG),
        Field("reached_hiring_manager_review_flag", "reach_mgr_review_flag", FLAG),
        Field("reached_hiring_manager_screen_flag", "reach_mgr_screen_flag", FLAG),
        Field("reached_recruiter_screen_flag", "reach_recruit_screen_flag", FLAG),
        Field("src_avenue_value", "refrl_flag", integer("smallint")),
        Field("relocation_required", "reloc_req_flag", FLAG),
        Field("offer_options", "job_offr_stock_optn_cnt", integer("int")),
        Field("offer_base", "job_offr_base_amt_local", DECIMAL),
        Field("offer_bonus", "job_offr_bonus_amt_local", DECIMAL),
        Field("offer_signing_bonus", "job_offr_sign_bonus_amt_local", DECIMAL),
        Field("allowance_amount_1", "alw_1_amt_local", MONEY),
        Field("allowance_amount_2", "alw_2_amt_local", MONEY),
        Field("allowance_amount_3", "alw_3_amt_local", MONEY),
    ),
    aged_by="job_app_create_date",
)

# A second feed on the same extract, which maintains a lookup table of all requisitions.
REQUISITIONS = replace(
    APPLICATIONS,
    fact_name="job_app_reqn",
    attributes=(Category("req_id", "job_reqn_id", lookup="job_reqn"),),
    aged_by="first_batch",
)
