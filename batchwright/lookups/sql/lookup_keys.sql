-- uses: row_lookup_ids
SELECT row_lookup_ids.*
FROM job_app_extract
JOIN row_lookup_ids USING (row_id)
