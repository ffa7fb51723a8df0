-- uses: newest_rows, home_rows
SELECT DISTINCT CASE WHEN h.app_key IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS merge_action,
       s.job_app_id, s.job_app_src_sys_id, s.job_app_sub_src_sys_id
FROM newest_rows AS s
LEFT JOIN home_rows AS h USING (app_key)
WHERE h.app_key IS NULL OR s.signature <> h.signature
