-- The row that each pending batch offers for each application, as a merge would store it.
-- uses: latest_per_batch, backlog_members, member_ids, home_source
SELECT source_extracted_date AS src_file_date, app_key, job_app_id,
       (SELECT job_app_src_sys_id FROM home_source) AS job_app_src_sys_id,
       (SELECT job_app_sub_src_sys_id FROM home_source) AS job_app_sub_src_sys_id,
       COLUMNS('(cand|reqn|emp)_id$|_code$|^(job|expect).*_date$|_flag$|_cnt$|_local$'),
       ids['job_offr_stat_typ'] AS job_offr_stat_typ_id,
       ids['reloc_policy_typ'] AS job_reqn_reloc_policy_typ_id,
       ids['dispostn_reasn_typ'] AS job_app_dispostn_reasn_typ_id,
       ids['job_app_src_ref_typ'] AS job_app_src_ref_typ_id,
       ids['job_app_sub_src_ref_typ'] AS job_app_sub_src_ref_typ_id,
       ids['job_app_src_refrl_typ'] AS job_app_src_refrl_typ_id,
       ids['job_offr_decln_reasn_typ'] AS job_offr_decln_reasn_typ_id,
       TIMESTAMP '2024-07-01 12:00:00' AS etl_create_datetm,
       'etl_test' AS etl_create_emp_login_name,
       TIMESTAMP '2024-07-01 12:00:00' AS etl_update_datetm,
       'etl_test' AS etl_update_emp_login_name
FROM latest_per_batch
SEMI JOIN backlog_dates ON src_file_date = source_extracted_date
LEFT JOIN (
    SELECT row_id, map_from_entries(list(DISTINCT (lookup, member_id))) AS ids
    FROM category_values
    JOIN (FROM member_ids UNION ALL BY NAME FROM backlog_members) USING (lookup, name_key)
    WHERE since IS NULL OR since <= source_extracted_date
    GROUP BY row_id
) USING (row_id)
