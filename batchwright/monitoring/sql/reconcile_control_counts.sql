-- uses: target_batches, targets
SELECT target_tbl_name, src_file_date, coalesce(b.batch_rows, 0) AS batch_rows,
       src_tbl_rec_cnt AS control_count,
       CASE WHEN c.target_tbl_name IS NULL THEN 'NOT_LOADED'
            WHEN b.batch_rows IS NULL THEN 'NO_BATCH'
            WHEN control_count IS NULL THEN 'UNKNOWN'
            WHEN control_count = b.batch_rows THEN 'MATCH'
            WHEN control_count < b.batch_rows THEN 'SHORT'
            WHEN control_count % b.batch_rows = 0 THEN 'RELOADED'
            ELSE 'OVER' END AS verdict
FROM target_batches AS b
FULL JOIN (SELECT * FROM etl_control SEMI JOIN targets USING (target_tbl_name, src_tbl_name)) AS c
    USING (target_tbl_name, src_file_date)
