-- uses: read_values
SELECT row_id, bad.source_extracted_date, id.result AS job_app_id, bad.column_name, bad.raw_value
FROM read_values AS bad
JOIN read_values AS id USING (row_id)
WHERE bad.is_bad AND id.column_name = 'application_id'
