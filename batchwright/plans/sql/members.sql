-- The rows of all seven lookups.
SELECT lookup, member_id, member_name, upper(trim(member_name, ' ')) AS name_key
FROM (
    SELECT 'job_offr_stat_typ', * FROM job_offr_stat_typ
    UNION ALL SELECT 'reloc_policy_typ', * FROM reloc_policy_typ
    UNION ALL SELECT 'dispostn_reasn_typ', * FROM dispostn_reasn_typ
    UNION ALL SELECT 'job_app_src_ref_typ', * FROM job_app_src_ref_typ
    UNION ALL SELECT 'job_app_sub_src_ref_typ', * FROM job_app_sub_src_ref_typ
    UNION ALL SELECT 'job_app_src_refrl_typ', * FROM job_app_src_refrl_typ
    UNION ALL SELECT 'job_offr_decln_reasn_typ', * FROM job_offr_decln_reasn_typ
) AS lookups (lookup, member_id, member_name)
