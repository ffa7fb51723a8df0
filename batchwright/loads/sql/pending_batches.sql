-- uses: pending_loads
SELECT target_tbl_name, src_file_date, reason, batch_rows, last_loaded_at,
       (row_number() OVER (PARTITION BY target_tbl_name ORDER BY src_file_date))::INTEGER
           AS queue_position
FROM pending_loads
