SELECT job_app_id, job_app_src_sys_id, job_app_sub_src_sys_id, src_sys_name, sub_src_sys_name,
       COLUMNS('(cand|reqn|emp)_id$|^job_code$|_date$'),
       job_offr_stat_typ_name,
       reloc_policy_typ_name AS job_reqn_reloc_policy_typ_name,
       dispostn_reasn_typ_name AS job_app_dispostn_reasn_typ_name,
       job_app_src_ref_typ_name,
       job_app_sub_src_ref_typ_name,
       job_app_src_refrl_typ_name,
       job_offr_decln_reasn_typ_name,
       COLUMNS('_(currn_code|flag|cnt|local)$'),
       date_trunc('month', job_app_create_date)::DATE AS create_month
FROM job_app
LEFT JOIN src_sys_registry
    ON src_sys_id = job_app_src_sys_id AND sub_src_sys_id = job_app_sub_src_sys_id
LEFT JOIN job_offr_stat_typ USING (job_offr_stat_typ_id)
LEFT JOIN reloc_policy_typ ON reloc_policy_typ_id = job_reqn_reloc_policy_typ_id
LEFT JOIN dispostn_reasn_typ ON dispostn_reasn_typ_id = job_app_dispostn_reasn_typ_id
LEFT JOIN job_app_src_ref_typ USING (job_app_src_ref_typ_id)
LEFT JOIN job_app_sub_src_ref_typ USING (job_app_sub_src_ref_typ_id)
LEFT JOIN job_app_src_refrl_typ USING (job_app_src_refrl_typ_id)
LEFT JOIN job_offr_decln_reasn_typ USING (job_offr_decln_reasn_typ_id)
