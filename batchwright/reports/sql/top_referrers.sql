-- uses: dated_applications
SELECT create_year,
       (row_number() OVER (PARTITION BY create_year ORDER BY hires DESC, referrals DESC, emp_id))
           ::INTEGER AS place,
       emp_id, referrals, hires
FROM (
    SELECT year(job_app_create_date)::INTEGER AS create_year,
           upper(trim(refrl_emp_id, ' ')) AS emp_id,
           count(*) AS referrals,
           count(job_offr_accpt_date)
               FILTER (job_offr_decln_date IS NULL AND job_offr_rescind_date IS NULL) AS hires
    FROM dated_applications
    WHERE emp_id <> '' AND create_year IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
