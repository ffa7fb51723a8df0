-- uses: conformed_rows
SELECT row_id, job_app_id, cand_id, job_reqn_id, job_code, job_reqn_sal_currn_code,
       job_offr_sal_currn_code
FROM conformed_rows
