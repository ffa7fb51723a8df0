-- Every extract row, typed, with categories as folded names. Rows differ if their signatures do.
-- uses: read_values
SELECT *,
       job_app_id IS NOT NULL AND len(bad_columns) = 0 AS is_good,
       coalesce(upper(trim(job_app_id, ' ')), '') AS app_key,
       [UNPACK(coalesce(upper(trim(COLUMNS('(cand|reqn|emp)_id$|_code$|_name$'), ' ')), ''))]
           AS texts,
       [UNPACK(coalesce(COLUMNS('^(job|expect).*_date$'), DATE '1900-01-01'))] AS dates,
       [UNPACK(coalesce(COLUMNS('_flag$|_cnt$|_local$'), 0))] AS numbers,
       (texts, dates, numbers) AS signature
FROM (
    SELECT row_id, source_extracted_date, loaded_at, bad_columns,
           v['application_id'] AS job_app_id,
           v['candidate_id'] AS cand_id,
           v['req_id'] AS job_reqn_id,
           v['job_profile_id'] AS job_code,
           v['created_date_time']::DATE AS job_app_create_date,
           v['modified_date_time']::DATE AS job_app_update_date,
           v['offer_sent_date']::DATE AS job_offr_sent_date,
           v['offer_extended_date']::DATE AS job_offr_extend_date,
           v['offer_accept_date']::DATE AS job_offr_accpt_date,
           v['offer_decline_date']::DATE AS job_offr_decln_date,
           v['date_rescinded']::DATE AS job_offr_rescind_date,
           v['expected_start_date']::DATE AS expect_start_date,
           v['reports_to_manager'] AS mgr_emp_id,
           v['referred_by'] AS refrl_emp_id,
           v['rar_status'] AS job_offr_stat_typ_name,
           v['relocation_policy'] AS job_reqn_reloc_policy_typ_name,
           v['disposition_reason'] AS job_app_dispostn_reasn_typ_name,
           v['source_reference_type'] AS job_app_src_ref_typ_name,
           v['source_referring_value'] AS job_app_sub_src_ref_typ_name,
           v['src_avenue_type'] AS job_app_src_refrl_typ_name,
           v['offer_decline_reason'] AS job_offr_decln_reasn_typ_name,
           v['salary_currency_code'] AS job_reqn_sal_currn_code,
           v['offer_currency'] AS job_offr_sal_currn_code,
           v['eu_work_eligibility']::SMALLINT AS eu_wrk_elig_flag,
           v['immigration_required']::SMALLINT AS immi_req_flag,
           v['reached_hiring_manager_review_flag']::SMALLINT AS reach_mgr_review_flag,
           v['reached_hiring_manager_screen_flag']::SMALLINT AS reach_mgr_screen_flag,
           v['reached_recruiter_screen_flag']::SMALLINT AS reach_recruit_screen_flag,
           v['src_avenue_value']::SMALLINT AS refrl_flag,
           v['relocation_required']::SMALLINT AS reloc_req_flag,
           v['offer_options']::INTEGER AS job_offr_stock_optn_cnt,
           v['offer_base']::DECIMAL(19, 4) AS job_offr_base_amt_local,
           v['offer_bonus']::DECIMAL(19, 4) AS job_offr_bonus_amt_local,
           v['offer_signing_bonus']::DECIMAL(19, 4) AS job_offr_sign_bonus_amt_local,
           v['allowance_amount_1']::DECIMAL(19, 4) AS alw_1_amt_local,
           v['allowance_amount_2']::DECIMAL(19, 4) AS alw_2_amt_local,
           v['allowance_amount_3']::DECIMAL(19, 4) AS alw_3_amt_local
    FROM job_app_extract
    JOIN (
        SELECT row_id,
               map_from_entries(list((column_name, result))) AS v,
               coalesce(list_sort(list(column_name) FILTER (is_bad)), []) AS bad_columns
        FROM read_values
        GROUP BY row_id
    ) USING (row_id)
)
