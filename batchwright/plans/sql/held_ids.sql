-- One row per stored application and lookup, with the id that it holds, possibly null.
SELECT job_app_id, job_app_src_sys_id, job_app_sub_src_sys_id, lookup, member_id
FROM job_app
UNPIVOT INCLUDE NULLS (member_id FOR lookup IN (
    job_offr_stat_typ_id AS job_offr_stat_typ,
    job_reqn_reloc_policy_typ_id AS reloc_policy_typ,
    job_app_dispostn_reasn_typ_id AS dispostn_reasn_typ,
    job_app_src_ref_typ_id AS job_app_src_ref_typ,
    job_app_sub_src_ref_typ_id AS job_app_sub_src_ref_typ,
    job_app_src_refrl_typ_id AS job_app_src_refrl_typ,
    job_offr_decln_reasn_typ_id AS job_offr_decln_reasn_typ
))
