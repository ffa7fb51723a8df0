-- uses: latest_per_batch, read_values, batches
WITH cells AS (
    SELECT l.source_extracted_date AS listed_in, app_key, column_name,
           coalesce(upper(trim(result, ' ')),
                    CASE WHEN kind = 'date' THEN '1900-01-01'
                         WHEN kind IN ('decimal', 'money') THEN '0.0000'
                         WHEN kind IN ('flag', 'smallint', 'int') THEN '0'
                         ELSE '' END) AS value
    FROM latest_per_batch AS l
    JOIN read_values USING (row_id)
), newer AS (
    SELECT * FROM cells JOIN batches ON listed_in = source_extracted_date
    WHERE previous_date IS NOT NULL
), older AS (
    SELECT * FROM cells JOIN batches ON listed_in = previous_date
)
SELECT source_extracted_date, app_key,
       CASE WHEN count(older.value) = 0 THEN 'ADDED'
            WHEN count(newer.value) = 0 THEN 'DROPPED'
            ELSE 'CHANGED' END AS change_type,
       string_agg(column_name, ',' ORDER BY column_name) FILTER (newer.value <> older.value)
           AS changed_columns
FROM newer
FULL JOIN older USING (source_extracted_date, app_key, column_name)
WHERE newer.value IS DISTINCT FROM older.value
GROUP BY ALL
