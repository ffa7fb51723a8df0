SELECT job_app_id, job_app_src_sys_id, job_app_sub_src_sys_id,
       coalesce(COLUMNS(['cand_id', 'job_reqn_id', 'job_code']), ''),
       coalesce(COLUMNS('_date$'), DATE '1900-01-01'),
       coalesce(COLUMNS('_emp_id$'), ''),
       coalesce(COLUMNS('_typ_id$'), 0),
       coalesce(COLUMNS('_currn_code$'), ''),
       coalesce(COLUMNS('_(flag|cnt|local)$'), 0)
FROM job_app
