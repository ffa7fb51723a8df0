-- uses: conformed_rows
SELECT source_extracted_date, count(*) AS row_count, count(DISTINCT row_id) AS distinct_rows,
       count(DISTINCT nullif(app_key, '')) AS applications,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) FILTER (loaded_at > began + INTERVAL 24 HOURS) AS late_rows
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY source_extracted_date) AS began
      FROM conformed_rows)
GROUP BY source_extracted_date
