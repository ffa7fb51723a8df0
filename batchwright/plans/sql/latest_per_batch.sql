-- The latest good row of each application in each batch.
-- uses: conformed_rows
SELECT *
FROM conformed_rows
WHERE is_good
QUALIFY row_number() OVER (
    PARTITION BY app_key, source_extracted_date ORDER BY loaded_at DESC, row_id DESC) = 1
