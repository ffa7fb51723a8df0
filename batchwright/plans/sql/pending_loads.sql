-- The batches that each target still has to load.
-- uses: target_batches
SELECT b.*,
       CASE WHEN c.target_tbl_name IS NULL THEN 'NEW'
            WHEN reprocess_flag = 1 THEN 'FLAGGED'
            WHEN src_tbl_load_datetm IS NULL OR src_tbl_load_datetm < last_loaded_at THEN 'LATE'
       END AS reason,
       batch_rows + CASE WHEN reason = 'NEW' THEN 0 ELSE src_tbl_rec_cnt END AS count_afterwards
FROM target_batches AS b
LEFT JOIN etl_control AS c USING (target_tbl_name, src_tbl_name, src_file_date)
WHERE reason IS NOT NULL
