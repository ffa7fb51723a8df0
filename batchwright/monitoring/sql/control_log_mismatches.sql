WITH logged AS (
    SELECT task_name, src_file_date, 'LOG_ONLY' AS problem, count(*) AS entries,
           max(event_time) AS last_seen
    FROM etl_execution_log
    WHERE event_step = 'LOAD' AND event_name = 'END' AND src_file_date IS NOT NULL
    GROUP BY ALL
), recorded AS (
    SELECT 'LOAD_' || target_tbl_name AS task_name, src_file_date, 'CONTROL_ONLY', count(*),
           max(target_tbl_load_datetm)
    FROM etl_control
    GROUP BY ALL
)
SELECT * FROM logged ANTI JOIN recorded USING (task_name, src_file_date)
UNION ALL
SELECT * FROM recorded ANTI JOIN logged USING (task_name, src_file_date)
