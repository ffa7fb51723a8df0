-- uses: conformed_rows
SELECT DISTINCT row_id, source_extracted_date,
       CASE WHEN is_good THEN 'ACCEPTED' WHEN app_key = '' THEN 'BLANK_KEY' ELSE 'BAD_VALUE' END
           AS verdict,
       nullif(array_to_string(bad_columns, ','), '') AS bad_columns
FROM conformed_rows
