-- The batches that the applications still have to load.
-- uses: pending_loads
SELECT src_file_date, batch_rows, count_afterwards
FROM pending_loads
WHERE target_tbl_name = 'JOB_APP'
