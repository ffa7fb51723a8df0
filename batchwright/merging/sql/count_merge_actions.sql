-- uses: typed_rows, home_rows, batches
WITH source AS (
    SELECT * FROM typed_rows
    QUALIFY row_number() OVER (
        PARTITION BY app_key, source_extracted_date ORDER BY loaded_at DESC, row_id DESC) = 1
), actions AS (
    SELECT source_extracted_date, app_key,
           count(h.app_key) = 0 AS inserts,
           bool_or(s.signature <> h.signature) AS updates,
           bool_or(s.signature <> h.signature AND s.job_app_update_date < h.job_app_update_date)
               AS is_stale
    FROM source AS s
    LEFT JOIN home_rows AS h USING (app_key)
    GROUP BY ALL
)
SELECT source_extracted_date, count(app_key) AS staged,
       count(*) FILTER (inserts) AS inserted, count(*) FILTER (updates) AS updated,
       staged - inserted - updated AS unchanged, inserted + updated AS affected,
       count(*) FILTER (is_stale) AS stale_updates
FROM batches
LEFT JOIN actions USING (source_extracted_date)
GROUP BY source_extracted_date
