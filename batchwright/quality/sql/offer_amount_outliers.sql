SELECT job_app_id, job_app_src_sys_id, job_app_sub_src_sys_id, job_offr_base_amt_local AS amount,
       quantile_disc(job_offr_base_amt_local, 0.5) OVER peers AS median_amount,
       count(*) OVER peers AS group_rows,
       CASE WHEN amount > median_amount THEN 'HIGH' ELSE 'LOW' END AS direction
FROM job_app
WHERE amount > 0 AND trim(job_code, ' ') <> '' AND trim(job_offr_sal_currn_code, ' ') <> ''
WINDOW peers AS (PARTITION BY upper(trim(job_code, ' ')), upper(trim(job_offr_sal_currn_code, ' ')))
QUALIFY group_rows >= 5 AND (amount > 5 * median_amount OR 5 * amount < median_amount)
