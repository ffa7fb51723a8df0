-- uses: pending_loads, conformed_rows
SELECT source_extracted_date, count(*) AS batch_rows,
       count(*) - count(DISTINCT row_id) AS copies,
       count(DISTINCT row_id) FILTER (app_key = '') AS blank_keys,
       count(DISTINCT row_id) FILTER (app_key <> '' AND NOT is_good) AS bad_rows,
       count(DISTINCT row_id) FILTER (is_good) - count(DISTINCT app_key) FILTER (is_good)
           AS superseded,
       count(DISTINCT app_key) FILTER (is_good) AS merged
FROM conformed_rows
WHERE source_extracted_date IN
    (SELECT src_file_date FROM pending_loads WHERE target_tbl_name = 'JOB_APP')
GROUP BY source_extracted_date
