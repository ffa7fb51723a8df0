-- uses: conformed_rows
SELECT source_extracted_date, app_key, count(*) AS row_count,
       count(DISTINCT row_id) AS distinct_rows,
       CASE WHEN app_key = '' THEN 'BLANK' WHEN distinct_rows = 1 THEN 'COPY' ELSE 'RESENT' END
           AS problem
FROM conformed_rows
GROUP BY source_extracted_date, app_key
HAVING app_key = '' OR row_count > 1
