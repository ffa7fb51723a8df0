-- uses: conformed_rows
SELECT row_id, mgr_emp_id, refrl_emp_id
FROM conformed_rows
