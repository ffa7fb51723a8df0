-- uses: newest_rows, home_rows
WITH written AS (
    SELECT s.* EXCLUDE (row_id, source_extracted_date, loaded_at, app_key, texts, dates, numbers,
                        null_safe_signature, signature)
               REPLACE (coalesce(h.job_app_id, s.job_app_id) AS job_app_id),
           coalesce(h.etl_create_datetm, TIMESTAMP '2024-07-01 12:00:00') AS etl_create_datetm,
           coalesce(h.etl_create_emp_login_name, 'etl_test') AS etl_create_emp_login_name,
           TIMESTAMP '2024-07-01 12:00:00' AS etl_update_datetm,
           'etl_test' AS etl_update_emp_login_name
    FROM newest_rows AS s
    LEFT JOIN home_rows AS h ON s.app_key = h.app_key
    WHERE h.app_key IS NULL OR s.null_safe_signature <> h.null_safe_signature
)
SELECT * FROM job_app
ANTI JOIN written USING (job_app_id, job_app_src_sys_id, job_app_sub_src_sys_id)
UNION ALL BY NAME
SELECT * FROM written
