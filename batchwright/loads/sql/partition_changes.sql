-- All but rows_written, which depends on how the rows lie in files.
-- uses: backlog_versions
WITH placed AS (
    SELECT *, date_trunc('month', job_app_create_date)::DATE AS create_month
    FROM (FROM backlog_versions
          UNION ALL BY NAME
          FROM job_app ANTI JOIN home_source USING (job_app_src_sys_id, job_app_sub_src_sys_id))),
states AS (
    SELECT * RENAME (src_file_date AS written_in),
           create_month IS NOT DISTINCT FROM lag(create_month) OVER by_version AS was_here,
           create_month IS NOT DISTINCT FROM lead(create_month) OVER by_version AS stays_here
    FROM placed
    WINDOW by_version AS (
        PARTITION BY job_app_id, job_app_src_sys_id, job_app_sub_src_sys_id ORDER BY version))
SELECT src_file_date, job_app_src_sys_id, job_app_sub_src_sys_id, create_month,
       count(*) FILTER (written_in = src_file_date AND version = 1) AS inserted,
       count(*) FILTER (written_in = src_file_date AND version > 1 AND was_here) AS updated,
       count(*) FILTER (written_in = src_file_date AND version > 1 AND NOT was_here) AS moved_in,
       count(*) FILTER (replaced_in = src_file_date AND NOT stays_here) AS moved_out,
       count(*) FILTER (replaced_in IS DISTINCT FROM src_file_date) AS rows_after,
       coalesce(sum(job_offr_base_amt_local) FILTER (replaced_in IS DISTINCT FROM src_file_date), 0)
           AS base_total
FROM states
JOIN backlog_dates ON src_file_date BETWEEN coalesce(written_in, DATE '-infinity')
                                        AND coalesce(replaced_in, DATE 'infinity')
GROUP BY ALL
