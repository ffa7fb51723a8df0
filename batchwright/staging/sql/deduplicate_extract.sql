SELECT *, count(*) OVER (PARTITION BY source_extracted_date, app_key) - 1 AS dropped_rows
FROM (SELECT upper(trim(left(trim(application_id, ' '), 510), ' ')) AS app_key, *
      FROM job_app_extract)
WHERE app_key <> ''
QUALIFY row_number() OVER (
    PARTITION BY source_extracted_date, app_key ORDER BY loaded_at DESC, row_id DESC) = 1
