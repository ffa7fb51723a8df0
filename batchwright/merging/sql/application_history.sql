-- uses: latest_per_batch
SELECT app_key, (row_number() OVER by_date)::INTEGER AS version,
       source_extracted_date AS valid_from, lead(source_extracted_date) OVER by_date AS valid_to,
       * EXCLUDE (source_extracted_date, loaded_at, bad_columns, job_app_id, is_good, app_key,
                  texts, dates, numbers, signature)
FROM (
    SELECT * FROM latest_per_batch
    QUALIFY signature IS DISTINCT FROM
        lag(signature) OVER (PARTITION BY app_key ORDER BY source_extracted_date)
)
WINDOW by_date AS (PARTITION BY app_key ORDER BY source_extracted_date)
