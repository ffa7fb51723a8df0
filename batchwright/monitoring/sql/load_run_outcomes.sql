SELECT first(log_id ORDER BY place) AS log_id, task_name, src_file_date,
       attempt::INTEGER AS attempt, count(*) AS events,
       coalesce(first(event_name ORDER BY place) FILTER (ends_run), 'OPEN') AS outcome,
       first(records_inserted ORDER BY place) FILTER (ends_run) AS records_inserted,
       first(records_updated ORDER BY place) FILTER (ends_run) AS records_updated,
       first(records_affected ORDER BY place) FILTER (event_step = 'STAGE' AND event_name = 'END')
           AS rows_staged,
       first(event_step ORDER BY place) FILTER (event_name = 'ERROR') AS error_step
FROM (
    SELECT *, row_number() OVER so_far AS place,
           count(*) FILTER (event_step = 'LOAD' AND event_name = 'START') OVER so_far AS attempt,
           event_step = 'LOAD' AND event_name IN ('END', 'FAILED') AS ends_run
    FROM etl_execution_log
    WINDOW so_far AS (PARTITION BY task_name, src_file_date ORDER BY event_time, log_id)
)
WHERE attempt > 0
GROUP BY ALL
