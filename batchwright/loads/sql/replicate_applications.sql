-- uses: backlog_versions
WITH images AS (
    SELECT *, IF(version = 1, 'INSERT', 'UPDATE_AFTER') AS image FROM backlog_versions
    UNION ALL
    SELECT * REPLACE (replaced_in AS src_file_date), 'UPDATE_BEFORE' FROM backlog_versions),
named AS (
    SELECT lookup, member_id AS id, name_key FROM members
    UNION ALL
    SELECT lookup, member_id, name_key FROM backlog_members)
SELECT src_file_date, image, job_app_id, job_app_src_sys_id, job_app_sub_src_sys_id,
       COLUMNS('(cand|reqn|emp)_id$|^job_code$|^(job|expect).*_date$'),
       a.name_key AS job_offr_stat_typ_name,
       b.name_key AS job_reqn_reloc_policy_typ_name,
       c.name_key AS job_app_dispostn_reasn_typ_name,
       d.name_key AS job_app_src_ref_typ_name,
       e.name_key AS job_app_sub_src_ref_typ_name,
       f.name_key AS job_app_src_refrl_typ_name,
       g.name_key AS job_offr_decln_reasn_typ_name,
       COLUMNS('_(currn_code|flag|cnt|local)$|^etl_')
FROM images
LEFT JOIN named AS a ON a.lookup = 'job_offr_stat_typ' AND a.id = job_offr_stat_typ_id
LEFT JOIN named AS b ON b.lookup = 'reloc_policy_typ' AND b.id = job_reqn_reloc_policy_typ_id
LEFT JOIN named AS c ON c.lookup = 'dispostn_reasn_typ' AND c.id = job_app_dispostn_reasn_typ_id
LEFT JOIN named AS d ON d.lookup = 'job_app_src_ref_typ' AND d.id = job_app_src_ref_typ_id
LEFT JOIN named AS e ON e.lookup = 'job_app_sub_src_ref_typ' AND e.id = job_app_sub_src_ref_typ_id
LEFT JOIN named AS f ON f.lookup = 'job_app_src_refrl_typ' AND f.id = job_app_src_refrl_typ_id
LEFT JOIN named AS g ON g.lookup = 'job_offr_decln_reasn_typ' AND g.id = job_offr_decln_reasn_typ_id
WHERE src_file_date IS NOT NULL
