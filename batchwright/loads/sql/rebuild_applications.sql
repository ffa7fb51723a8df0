-- uses: latest_per_batch, home_source
SELECT first(job_app_id) OVER by_date AS job_app_id,
       (SELECT job_app_src_sys_id FROM home_source) AS job_app_src_sys_id,
       (SELECT job_app_sub_src_sys_id FROM home_source) AS job_app_sub_src_sys_id,
       * EXCLUDE (row_id, source_extracted_date, loaded_at, bad_columns, job_app_id, is_good,
                  app_key, texts, dates, numbers, signature),
       first(source_extracted_date) OVER by_date AS first_batch,
       source_extracted_date AS last_change_batch
FROM (
    SELECT * FROM latest_per_batch
    QUALIFY signature IS DISTINCT FROM
        lag(signature) OVER (PARTITION BY app_key ORDER BY source_extracted_date)
)
WINDOW by_date AS (PARTITION BY app_key ORDER BY source_extracted_date)
QUALIFY lead(source_extracted_date) OVER by_date IS NULL
