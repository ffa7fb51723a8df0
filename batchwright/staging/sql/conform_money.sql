-- uses: conformed_rows
SELECT row_id, alw_1_amt_local, alw_2_amt_local, alw_3_amt_local
FROM conformed_rows
