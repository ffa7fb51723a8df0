-- uses: dated_applications
WITH dates AS (
    SELECT job_app_id, job_app_src_sys_id, job_app_sub_src_sys_id, name, day
    FROM dated_applications UNPIVOT (day FOR name IN (COLUMNS('_date$')))
)
SELECT job_app_id, job_app_src_sys_id, job_app_sub_src_sys_id, earlier.name AS earlier_column,
       later.name AS later_column, (earlier.day - later.day)::INTEGER AS days_early
FROM dates AS earlier
JOIN dates AS later USING (job_app_id, job_app_src_sys_id, job_app_sub_src_sys_id)
WHERE later.day < earlier.day AND (earlier.name, later.name) IN (
    ('job_app_create_date', 'job_offr_extend_date'),
    ('job_offr_extend_date', 'job_offr_sent_date'),
    ('job_offr_sent_date', 'job_offr_accpt_date'),
    ('job_offr_sent_date', 'job_offr_decln_date'),
    ('job_offr_accpt_date', 'job_offr_rescind_date'),
    ('job_offr_accpt_date', 'expect_start_date'))
