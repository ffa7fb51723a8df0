SELECT row_id,
       nullif(trim(COLUMNS(* EXCLUDE (row_id, source_extracted_date, loaded_at)), ' '), ''),
       source_extracted_date,
       loaded_at
FROM job_app_extract
