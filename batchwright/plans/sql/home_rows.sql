-- The stored applications of the extract's own system, with a signature like that of typed_rows.
-- uses: home_source
SELECT *,
       upper(trim(job_app_id, ' ')) AS app_key,
       [UNPACK(upper(trim(COLUMNS('(cand|reqn|emp)_id$|_code$'), ' ')))] AS texts,
       [UNPACK(COLUMNS('^(job|expect).*_date$'))] AS dates,
       [UNPACK(COLUMNS('_typ_id$|_flag$|_cnt$|_local$')::DECIMAL(24, 4))] AS numbers,
       to_json((texts, dates, numbers::VARCHAR[]))::VARCHAR AS null_safe_signature,
       ([coalesce(x, '') FOR x IN texts],
        [coalesce(x, DATE '1900-01-01') FOR x IN dates],
        [coalesce(x, 0) FOR x IN numbers]) AS signature
FROM job_app
SEMI JOIN home_source USING (job_app_src_sys_id, job_app_sub_src_sys_id)
