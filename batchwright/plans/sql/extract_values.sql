-- One row per extract row and text column.
SELECT row_id, source_extracted_date, column_name, raw_value,
       nullif(trim(raw_value, ' '), '') AS cleaned
FROM job_app_extract
UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_extracted_date, loaded_at)))
)
