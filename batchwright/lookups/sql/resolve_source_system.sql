SELECT src_sys_id, sub_src_sys_id, src_sys_name, sub_src_sys_name,
       coalesce(upper(trim(src_sys_name, ' ')) = 'RECRUITING SUITE'
                AND upper(trim(sub_src_sys_name, ' ')) = 'NOT APPLICABLE', false) AS is_home,
       coalesce(stored, 0) AS applications
FROM src_sys_registry
FULL JOIN (
    SELECT job_app_src_sys_id AS src_sys_id, job_app_sub_src_sys_id AS sub_src_sys_id,
           count(*) AS stored
    FROM job_app GROUP BY ALL
) USING (src_sys_id, sub_src_sys_id)
