-- The good extract rows in the stored layout. Two rows differ if their signatures do.
-- uses: conformed_rows, row_lookup_ids, home_source
SELECT *,
       [UNPACK(upper(trim(COLUMNS('(cand|reqn|emp)_id$|_code$'), ' ')))] AS texts,
       [UNPACK(COLUMNS('^(job|expect).*_date$'))] AS dates,
       [UNPACK(COLUMNS('_typ_id$|_flag$|_cnt$|_local$')::DECIMAL(24, 4))] AS numbers,
       to_json((texts, dates, numbers::VARCHAR[]))::VARCHAR AS null_safe_signature,
       ([coalesce(x, '') FOR x IN texts],
        [coalesce(x, DATE '1900-01-01') FOR x IN dates],
        [coalesce(x, 0) FOR x IN numbers]) AS signature
FROM (
    SELECT row_id, source_extracted_date, loaded_at, app_key, job_app_id,
           (SELECT job_app_src_sys_id FROM home_source) AS job_app_src_sys_id,
           (SELECT job_app_sub_src_sys_id FROM home_source) AS job_app_sub_src_sys_id,
           COLUMNS('(cand|reqn|emp)_id$|^job_code$|^(job|expect).*_date$'),
           COLUMNS('_typ_id$'),
           COLUMNS('_currn_code$|_flag$|_cnt$|_local$')
    FROM conformed_rows
    JOIN row_lookup_ids USING (row_id)
    WHERE is_good
)
