-- uses: typed_rows, home_rows
WITH loaded AS (
    SELECT typed_rows.*
    FROM typed_rows
    JOIN etl_control ON src_file_date = source_extracted_date AND loaded_at <= src_tbl_load_datetm
    WHERE target_tbl_name = 'JOB_APP' AND src_tbl_name = 'JOB_APP_EXTRACT'
    QUALIFY row_number() OVER (
        PARTITION BY app_key ORDER BY source_extracted_date DESC, loaded_at DESC, row_id DESC) = 1
), cells AS (
    SELECT is_stored, app_key, job_app_id, column_name,
           coalesce(upper(trim(value, ' ')),
                    CASE WHEN regexp_matches(column_name, '_date$') THEN '1900-01-01'
                         WHEN regexp_matches(column_name, '_local$') THEN '0.0000'
                         WHEN regexp_matches(column_name, '(_typ_id|_flag|_cnt)$') THEN '0'
                         ELSE '' END) AS compared
    FROM (
        SELECT is_stored, app_key, job_app_id,
               COLUMNS('(cand|reqn|emp|typ)_id$|^(job|expect).*_date$|_(code|flag|cnt|local)$')
                   ::VARCHAR
        FROM (SELECT true AS is_stored, * FROM home_rows
              UNION ALL BY NAME
              SELECT false AS is_stored, * FROM loaded)
    )
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (is_stored, app_key, job_app_id))))
)
SELECT job_app_id, row_id, source_extracted_date, 'MISSING' AS problem,
       NULL::VARCHAR AS differing_columns
FROM loaded ANTI JOIN home_rows USING (app_key)
UNION ALL
SELECT h.job_app_id, row_id, source_extracted_date, 'DIFFERENT',
       string_agg(column_name, ',' ORDER BY column_name)
FROM cells AS h
JOIN cells AS s USING (app_key, column_name)
JOIN loaded USING (app_key)
WHERE h.is_stored AND NOT s.is_stored AND h.compared <> s.compared
GROUP BY ALL
