-- uses: conformed_rows
SELECT row_id, refrl_flag, job_offr_stock_optn_cnt, COLUMNS('^job_offr_.*_local$'),
       len([name FOR name IN bad_columns IF name NOT LIKE '%date%'])::INTEGER AS bad_values
FROM conformed_rows
