-- The seven lookup ids of each distinct extract row.
-- uses: category_values, member_ids
SELECT row_id,
       max(member_id) FILTER (lookup = 'job_offr_stat_typ') AS job_offr_stat_typ_id,
       max(member_id) FILTER (lookup = 'reloc_policy_typ') AS job_reqn_reloc_policy_typ_id,
       max(member_id) FILTER (lookup = 'dispostn_reasn_typ') AS job_app_dispostn_reasn_typ_id,
       max(member_id) FILTER (lookup = 'job_app_src_ref_typ') AS job_app_src_ref_typ_id,
       max(member_id) FILTER (lookup = 'job_app_sub_src_ref_typ') AS job_app_sub_src_ref_typ_id,
       max(member_id) FILTER (lookup = 'job_app_src_refrl_typ') AS job_app_src_refrl_typ_id,
       max(member_id) FILTER (lookup = 'job_offr_decln_reasn_typ') AS job_offr_decln_reasn_typ_id,
       (count(DISTINCT lookup) FILTER (name_key <> '' AND member_id IS NULL))::INTEGER AS unseen
FROM category_values
LEFT JOIN member_ids USING (lookup, name_key)
GROUP BY row_id
