-- uses: dated_applications
SELECT coalesce(strftime(job_app_create_date, '%Y-%m'), '') AS create_month,
       coalesce(upper(trim(job_app_src_ref_typ_name, ' ')), '') AS source_type,
       count(*) AS applications,
       count(*) FILTER (reach_recruit_screen_flag = 1) AS recruiter_screens,
       count(*) FILTER (reach_mgr_review_flag = 1) AS manager_reviews,
       count(*) FILTER (reach_mgr_screen_flag = 1) AS manager_screens,
       count(job_offr_sent_date) AS offers,
       count(job_offr_accpt_date) AS accepted,
       accepted / nullif(offers, 0) AS accept_rate
FROM dated_applications
LEFT JOIN job_app_src_ref_typ USING (job_app_src_ref_typ_id)
GROUP BY create_month, source_type
