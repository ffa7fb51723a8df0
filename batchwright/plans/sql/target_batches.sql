-- Each batch once for every target.
-- uses: batches, targets
SELECT target_tbl_name, src_tbl_name, source_extracted_date AS src_file_date, batch_rows,
       last_loaded_at
FROM (SELECT *, 'JOB_APP_EXTRACT' AS src_tbl_name FROM batches)
JOIN targets USING (src_tbl_name)
