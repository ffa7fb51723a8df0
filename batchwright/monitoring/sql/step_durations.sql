SELECT log_id, task_name, src_file_date, event_step, event_time AS started_at,
       coalesce(nullif(lead(event_name) OVER step, 'START'), 'OPEN') AS outcome,
       CASE WHEN outcome <> 'OPEN' THEN epoch_us(lead(event_time) OVER step) - epoch_us(event_time)
       END AS duration_us,
       CASE WHEN outcome <> 'OPEN' THEN lead(records_affected) OVER step END AS records_affected
FROM etl_execution_log
WHERE event_name IN ('START', 'END', 'ERROR', 'FAILED')
WINDOW step AS (PARTITION BY task_name, src_file_date, event_step ORDER BY event_time, log_id)
QUALIFY event_name = 'START'
