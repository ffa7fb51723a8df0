-- A fresh summary at the start and after every batch, of which the last change is kept.
-- uses: backlog_versions
WITH moments AS (
    SELECT moment, row_number() OVER (ORDER BY moment) AS step
    FROM (SELECT src_file_date AS moment FROM backlog_dates UNION ALL SELECT DATE '-infinity')),
states AS (
    SELECT job_app_src_sys_id, job_app_sub_src_sys_id, upper(trim(job_reqn_id, ' ')) AS req_key,
           src_file_date, replaced_in, nullif(COLUMNS('^job.*_date$'), DATE '1900-01-01')
    FROM (FROM backlog_versions
          UNION ALL BY NAME
          FROM job_app ANTI JOIN home_source USING (job_app_src_sys_id, job_app_sub_src_sys_id))),
summaries AS (
    SELECT job_app_src_sys_id, job_app_sub_src_sys_id, req_key, moment, step,
           count(*) AS applications, count(job_offr_sent_date) AS offers, count(hired) AS hires,
           min(job_app_create_date) AS first_application, min(hired) AS first_hire
    FROM (SELECT *, IF(coalesce(job_offr_decln_date, job_offr_rescind_date) IS NULL,
                       job_offr_accpt_date, NULL) AS hired
          FROM states WHERE req_key <> '')
    JOIN moments ON moment >= coalesce(src_file_date, DATE '-infinity')
                AND moment < coalesce(replaced_in, DATE 'infinity')
    GROUP BY ALL),
compared AS (
    SELECT *,
           (step - 1, applications, offers, hires, first_application, first_hire) IS DISTINCT FROM
               lag((step, applications, offers, hires, first_application, first_hire))
               OVER (PARTITION BY job_app_src_sys_id, job_app_sub_src_sys_id, req_key ORDER BY step)
               AS is_change
    FROM summaries)
SELECT * EXCLUDE (moment, step, is_change),
       (first_hire - first_application)::INTEGER AS days_to_fill,
       max(moment) FILTER (is_change AND step > 1)
           OVER (PARTITION BY job_app_src_sys_id, job_app_sub_src_sys_id, req_key)
           AS last_change_batch
FROM compared
QUALIFY step = (SELECT max(step) FROM moments)
