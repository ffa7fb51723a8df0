-- uses: conformed_rows
SELECT emp_id, managed_rows, referred_rows, own_referrals
FROM (
    SELECT mgr_emp_id AS emp_id, count(*) AS managed_rows,
           count(*) FILTER (mgr_emp_id = refrl_emp_id) AS own_referrals
    FROM conformed_rows WHERE job_app_id IS NOT NULL GROUP BY ALL
)
JOIN (
    SELECT refrl_emp_id AS emp_id, count(*) AS referred_rows
    FROM conformed_rows WHERE job_app_id IS NOT NULL GROUP BY ALL
) USING (emp_id)
