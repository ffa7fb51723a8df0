-- uses: read_values
SELECT source_extracted_date, column_name,
       coalesce(sum(repeats) FILTER (cleaned IS NOT NULL), 0)::BIGINT AS non_blank,
       coalesce(sum(repeats) FILTER (is_lost), 0)::BIGINT AS lost,
       first(cleaned ORDER BY repeats DESC, cleaned) FILTER (is_lost) AS commonest_lost
FROM (
    SELECT v.source_extracted_date, column_name, cleaned, count(*) AS repeats,
           cleaned IS NOT NULL AND (result IS NULL OR length(cleaned) > width) AS is_lost
    FROM job_app_extract
    JOIN read_values AS v USING (row_id)
    WHERE kind IN ('text', 'code', 'employee', 'flag', 'money')
    GROUP BY ALL
)
GROUP BY ALL
