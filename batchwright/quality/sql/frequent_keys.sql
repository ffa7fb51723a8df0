-- uses: extract_values
SELECT column_name, coalesce(upper(cleaned), '') AS value_key, count(*) AS estimated_rows
FROM extract_values
WHERE column_name IN
    ('application_id', 'candidate_id', 'req_id', 'job_profile_id', 'source_referring_value')
GROUP BY ALL
HAVING count(*) * 100 >= (SELECT count(*) FROM job_app_extract)
