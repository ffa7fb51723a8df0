-- uses: pending_loads
SELECT *
FROM job_app_extract
WHERE source_extracted_date =
    (SELECT min(src_file_date) FROM pending_loads WHERE target_tbl_name = 'JOB_APP')
