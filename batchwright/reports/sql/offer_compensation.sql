SELECT coalesce(upper(trim(job_offr_sal_currn_code, ' ')), '') AS currency,
       coalesce(upper(trim(job_code, ' ')), '') AS job_key,
       count(*) AS offers,
       sum(job_offr_base_amt_local) AS base_total,
       coalesce(sum(job_offr_bonus_amt_local), 0) + coalesce(sum(job_offr_sign_bonus_amt_local), 0)
           AS bonus_total,
       coalesce(sum(alw_1_amt_local), 0) + coalesce(sum(alw_2_amt_local), 0)
           + coalesce(sum(alw_3_amt_local), 0) AS allowance_total,
       coalesce(sum(job_offr_stock_optn_cnt), 0)::BIGINT AS options_total,
       list_sort(list(job_offr_base_amt_local))[(count(*) + 1) // 2] AS median_base
FROM job_app
WHERE job_offr_base_amt_local > 0
GROUP BY currency, job_key
