WITH endings AS (
    SELECT *, row_number() OVER so_far AS place,
           count(*) FILTER (event_name = 'END') OVER so_far AS successes
    FROM etl_execution_log
    WHERE event_step = 'LOAD' AND event_name IN ('END', 'FAILED')
    WINDOW so_far AS (PARTITION BY task_name ORDER BY event_time, log_id)
), incidents AS (
    SELECT first(log_id ORDER BY place) AS log_id, task_name, min(event_time) AS failed_at,
           first(message ORDER BY place) AS first_message, count(*) AS failures, successes
    FROM endings WHERE event_name = 'FAILED' GROUP BY ALL
)
SELECT i.* EXCLUDE (successes), e.event_time AS recovered_at,
       epoch_us(e.event_time) - epoch_us(failed_at) AS outage_us
FROM incidents AS i
LEFT JOIN endings AS e
    ON e.task_name = i.task_name AND e.event_name = 'END' AND e.successes = i.successes + 1
