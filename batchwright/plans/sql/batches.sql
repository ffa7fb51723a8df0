-- Each batch with its size, its last arrival and the date of the batch before.
SELECT source_extracted_date, count(*) AS batch_rows, max(loaded_at) AS last_loaded_at,
       lag(source_extracted_date) OVER (ORDER BY source_extracted_date) AS previous_date
FROM job_app_extract
GROUP BY source_extracted_date
