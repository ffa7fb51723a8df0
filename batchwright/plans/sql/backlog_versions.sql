-- Every state of a home row while the backlog loads. The state as given has no src_file_date.
-- uses: backlog_rows
WITH stored AS (
    SELECT *, upper(trim(job_app_id, ' ')) AS app_key
    FROM job_app SEMI JOIN home_source USING (job_app_src_sys_id, job_app_sub_src_sys_id)),
offered AS (
    FROM stored
    UNION ALL BY NAME
    SELECT r.* REPLACE (coalesce(s.job_app_id, first(r.job_app_id) OVER (
               PARTITION BY r.app_key ORDER BY src_file_date)) AS job_app_id)
    FROM backlog_rows AS r LEFT JOIN stored AS s ON r.app_key = s.app_key),
signed AS (
    SELECT *,
           [UNPACK(coalesce(upper(trim(COLUMNS('(cand|reqn|emp)_id$|_code$'), ' ')), ''))] AS texts,
           [UNPACK(coalesce(COLUMNS('^(job|expect).*_date$'), DATE '1900-01-01'))] AS dates,
           [UNPACK(coalesce(COLUMNS('_typ_id$|_flag$|_cnt$|_local$'), 0)::DECIMAL(24, 4))]
               AS numbers
    FROM offered)
SELECT * EXCLUDE (texts, dates, numbers),
       row_number() OVER by_date AS version,
       lead(src_file_date) OVER by_date AS replaced_in
FROM (
    FROM signed
    QUALIFY (texts, dates, numbers) IS DISTINCT FROM lag((texts, dates, numbers)) OVER (
        PARTITION BY job_app_id ORDER BY src_file_date NULLS FIRST))
WINDOW by_date AS (PARTITION BY job_app_id ORDER BY src_file_date NULLS FIRST)
