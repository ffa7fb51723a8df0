SELECT target_tbl_name, src_tbl_name, count(*) AS batches, max(src_file_date) AS last_file_date,
       (DATE '2024-07-01' - max(src_file_date))::INTEGER AS days_behind,
       max(src_file_date - previous_date)::INTEGER AS longest_gap_days,
       count(*) FILTER (reprocess_flag = 1) AS flagged,
       avg(epoch_us(target_tbl_load_datetm) - epoch_us(src_tbl_load_datetm)) / 1e6
           AS mean_wait_seconds
FROM (
    SELECT *, lag(src_file_date) OVER (
        PARTITION BY target_tbl_name, src_tbl_name ORDER BY src_file_date) AS previous_date
    FROM etl_control
)
GROUP BY ALL
