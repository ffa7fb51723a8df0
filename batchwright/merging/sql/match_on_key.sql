-- uses: newest_rows, home_rows
SELECT app_key,
       CASE WHEN count(h.app_key) = 0 THEN 'NEW'
            WHEN count(s.app_key) = 0 THEN 'ABSENT'
            WHEN bool_or(s.signature <> h.signature) THEN 'CHANGED'
            ELSE 'SAME' END AS state,
       row_id, source_extracted_date
FROM newest_rows AS s
FULL JOIN home_rows AS h USING (app_key)
GROUP BY ALL
