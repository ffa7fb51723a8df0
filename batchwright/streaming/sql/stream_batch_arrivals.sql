-- uses: conformed_rows
SELECT source_extracted_date, date_trunc('hour', loaded_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (app_key = '') AS blank_keys,
       count(*) FILTER (len(bad_columns) > 0) AS bad_rows,
       max(loaded_at) AS last_loaded_at
FROM conformed_rows
GROUP BY ALL
