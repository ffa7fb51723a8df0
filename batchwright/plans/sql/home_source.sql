-- The ids of the system that the extract comes from.
SELECT src_sys_id AS job_app_src_sys_id, sub_src_sys_id AS job_app_sub_src_sys_id
FROM src_sys_registry
WHERE upper(trim(src_sys_name, ' ')) = 'RECRUITING SUITE'
  AND upper(trim(sub_src_sys_name, ' ')) = 'NOT APPLICABLE'
