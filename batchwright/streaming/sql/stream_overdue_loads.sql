SELECT log_id, task_name, src_file_date, event_time AS started_at,
       event_time + INTERVAL 15 MINUTES AS deadline
FROM etl_execution_log AS s
WHERE event_step = 'LOAD' AND event_name = 'START'
  AND deadline + INTERVAL 1 SECOND < (SELECT max(event_time) FROM etl_execution_log)
  AND NOT EXISTS (
      SELECT 1
      FROM etl_execution_log AS e
      WHERE e.event_step = 'LOAD' AND e.event_name IN ('END', 'FAILED')
        AND e.task_name = s.task_name AND e.src_file_date IS NOT DISTINCT FROM s.src_file_date
        AND (e.event_time, e.log_id) > (s.event_time, s.log_id)
        AND e.event_time <= s.event_time + INTERVAL 15 MINUTES)
