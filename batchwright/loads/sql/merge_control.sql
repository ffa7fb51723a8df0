-- uses: pending_loads
SELECT * FROM etl_control
ANTI JOIN pending_loads USING (target_tbl_name, src_tbl_name, src_file_date)
UNION ALL
SELECT target_tbl_name, src_tbl_name, src_file_date, TIMESTAMP '2024-07-01 12:00:00',
       last_loaded_at, count_afterwards, 0::SMALLINT,
       CASE WHEN reason <> 'NEW' THEN TIMESTAMP '2024-07-01 12:00:00' END,
       CASE WHEN reason <> 'NEW' THEN 'etl_test' END
FROM pending_loads
