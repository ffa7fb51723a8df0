-- uses: conformed_rows
SELECT row_id, eu_wrk_elig_flag, immi_req_flag, reach_mgr_review_flag, reach_mgr_screen_flag,
       reach_recruit_screen_flag, reloc_req_flag
FROM conformed_rows
