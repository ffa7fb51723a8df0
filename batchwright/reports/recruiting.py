"""Funnel, offer and referral metrics. All of them treat 1900-01-01 as a missing date."""

from pyspark.sql import DataFrame

from batchwright.functions.comparison import PLACEHOLDER_DATE, nullify_placeholder_date
from batchwright.functions.sql_text import stack
from batchwright.functions.text import fold, is_filled
from batchwright.operators.conform import replace_columns
from batchwright.operators.grouping import aggregate
from batchwright.operators.ordered import lower_medians
from batchwright.plans.applications import APPLICATIONS


def nullify_sentinel_dates(applications: DataFrame) -> DataFrame:
    """Replace 1900-01-01 with null in every application date field."""
    date_columns = [field.target for field in APPLICATIONS.fields_of_kind("date")]
    return replace_columns(
        applications,
        {column: nullify_placeholder_date(column) for column in date_columns},
    )


def filter_sent_offers(applications: DataFrame) -> DataFrame:
    """Return the applications for which an offer was sent."""
    return nullify_sentinel_dates(
        applications.filter(f"job_offr_sent_date != {PLACEHOLDER_DATE}")
    )


def build_funnel(fact_with_names: DataFrame) -> DataFrame:
    """Count applications reaching each stage by creation month and pre-joined source type name."""
    applications = nullify_sentinel_dates(fact_with_names).selectExpr(
        "*",
        f"coalesce({_month_expr('job_app_create_date')}, '') AS create_month",
        "coalesce(job_app_src_ref_typ_name, '') AS source_type",
    )
    return aggregate(
        applications,
        ["create_month", "source_type"],
        applications="count(*)",
        recruiter_screens="count_if(reach_recruit_screen_flag = 1)",
        manager_reviews="count_if(reach_mgr_review_flag = 1)",
        manager_screens="count_if(reach_mgr_screen_flag = 1)",
        offers="count(job_offr_sent_date)",
        accepted="count(job_offr_accpt_date)",
    ).selectExpr("*", "try_divide(accepted, offers) AS accept_rate")


def summarize_offer_outcomes(fact_with_names: DataFrame) -> DataFrame:
    """Summarize offer outcomes and time to decision by month. Requires the decline reason name."""
    outcome = """CASE WHEN job_offr_rescind_date IS NOT NULL THEN 'RESCINDED'
                      WHEN job_offr_decln_date IS NOT NULL THEN 'DECLINED'
                      WHEN job_offr_accpt_date IS NOT NULL THEN 'ACCEPTED'
                      ELSE 'OPEN' END"""
    reason = "IF(outcome = 'DECLINED', coalesce(job_offr_decln_reasn_typ_name, ''), '')"
    decision_date = (
        "coalesce(job_offr_rescind_date, job_offr_decln_date, job_offr_accpt_date)"
    )
    offers = filter_sent_offers(fact_with_names).selectExpr(
        f"{_month_expr('job_offr_sent_date')} AS sent_month",
        f"{outcome} AS outcome",
        f"{reason} AS decline_reason",
        f"datediff({decision_date}, job_offr_sent_date) AS days",
    )
    group_columns = ["sent_month", "outcome", "decline_reason"]
    share = "offers / sum(offers) OVER (PARTITION BY sent_month) AS share"
    counts = aggregate(offers, group_columns, offers="count(*)", mean_days="avg(days)")
    return counts.selectExpr(*group_columns, "offers", share, "mean_days")


def summarize_compensation(applications: DataFrame) -> DataFrame:
    """Compute exact offer totals and the median base pay per currency and job."""
    group_columns = ["currency", "job_key"]
    offers = applications.filter("job_offr_base_amt_local > 0").selectExpr(
        "*",
        f"{fold('job_offr_sal_currn_code')} AS currency",
        f"{fold('job_code')} AS job_key",
    )
    totals = aggregate(
        offers,
        group_columns,
        offers="count(*)",
        base_total=_total("job_offr_base_amt_local"),
        bonus_total=_total("job_offr_bonus_amt_local", "job_offr_sign_bonus_amt_local"),
        allowance_total=_total("alw_1_amt_local", "alw_2_amt_local", "alw_3_amt_local"),
        options_total="coalesce(sum(job_offr_stock_optn_cnt), 0)",
    )
    medians = lower_medians(offers, group_columns, "job_offr_base_amt_local")
    return totals.join(
        medians.selectExpr(*group_columns, "median AS median_base"), group_columns
    )


def rank_top_referrers(applications: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` employees whose referrals led to the most hires in each year."""
    is_referral = (
        f"{is_filled('refrl_emp_id')} AND job_app_create_date != {PLACEHOLDER_DATE}"
    )
    is_declined_or_rescinded = (
        "coalesce(job_offr_decln_date, job_offr_rescind_date) IS NOT NULL"
    )
    referrals = nullify_sentinel_dates(applications.filter(is_referral)).selectExpr(
        "year(job_app_create_date) AS create_year",
        f"{fold('refrl_emp_id')} AS emp_id",
        f"job_offr_accpt_date IS NOT NULL AND NOT {is_declined_or_rescinded} AS is_hire",
    )
    totals = aggregate(
        referrals,
        ["create_year", "emp_id"],
        referrals="count(*)",
        hires="count_if(is_hire)",
    )
    # Spark applies the limit in each task before the shuffle, so no task receives an entire year.
    window_spec = "PARTITION BY create_year ORDER BY hires DESC, referrals DESC, emp_id"
    ranked = totals.selectExpr(
        "create_year",
        f"row_number() OVER ({window_spec}) AS place",
        "emp_id",
        "referrals",
        "hires",
    )
    return ranked.filter(f"place <= {top_n}")


def daily_open_offers(applications: DataFrame) -> DataFrame:
    """Count offers sent, closed and still open per day, from the first sent date to the last."""
    first_decision_date = (
        "least(job_offr_accpt_date, job_offr_decln_date, job_offr_rescind_date)"
    )
    close_date = f"IF({first_decision_date} < job_offr_sent_date, job_offr_sent_date, {first_decision_date})"
    events = filter_sent_offers(applications).selectExpr(
        stack(["day", "opens"], [("job_offr_sent_date", "true"), (close_date, "false")])
    )
    count_exprs = {"sent": "count_if(opens)", "closed": "count_if(NOT opens)"}
    daily_counts = aggregate(events.filter("day IS NOT NULL"), ["day"], **count_exprs)
    # Unpartitioned windows are safe here: there is at most one row per day, whatever the volume.
    running_totals = daily_counts.selectExpr(
        "*",
        "sum(sent - closed) OVER (ORDER BY day) AS open_offers",
        "date_sub(lead(day) OVER (ORDER BY day), 1) AS quiet_until",
        "max(IF(sent > 0, day, NULL)) OVER () AS last_day",
    )
    gap_filled = running_totals.filter("day <= last_day").selectExpr(
        "*",
        "explode(sequence(0, datediff(least(quiet_until, last_day), day))) AS days_later",
    )
    return gap_filled.selectExpr(
        "date_add(day, days_later) AS calendar_day",
        "IF(days_later = 0, sent, 0) AS sent",
        "IF(days_later = 0, closed, 0) AS closed",
        "open_offers",
    )


def _month_expr(date_column: str) -> str:
    return f"substring(CAST({date_column} AS string), 1, 7)"


def _total(*amount_columns: str) -> str:
    row_total = " + ".join(f"coalesce({column}, 0)" for column in amount_columns)
    return f"sum(CAST({row_total} AS decimal(28,4)))"
