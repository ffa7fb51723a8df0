-- The latest good row of each application over all batches.
-- uses: typed_rows
SELECT *
FROM typed_rows
QUALIFY row_number() OVER (
    PARTITION BY app_key ORDER BY source_extracted_date DESC, loaded_at DESC, row_id DESC) = 1
