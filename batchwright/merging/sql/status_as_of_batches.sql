-- uses: latest_per_batch, batches
WITH as_of AS (
    SELECT b.source_extracted_date, app_key,
           arg_max(coalesce(job_offr_stat_typ_name, ''), l.source_extracted_date) AS status
    FROM batches AS b
    JOIN latest_per_batch AS l ON l.source_extracted_date <= b.source_extracted_date
    GROUP BY ALL
), moves AS (
    SELECT *, lag(status) OVER (PARTITION BY app_key ORDER BY source_extracted_date) AS earlier
    FROM as_of
)
SELECT source_extracted_date, status, count(*) FILTER (stands) AS applications,
       count(*) FILTER (stands AND moved) AS entered, count(*) FILTER (NOT stands) AS departed
FROM (
    SELECT source_extracted_date, status, true AS stands, status IS DISTINCT FROM earlier AS moved
    FROM moves
    UNION ALL
    SELECT source_extracted_date, earlier, false, true FROM moves WHERE earlier <> status
)
GROUP BY ALL
