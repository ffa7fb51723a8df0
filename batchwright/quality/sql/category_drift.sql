-- uses: category_values, batches
WITH shares AS (
    SELECT lookup, source_extracted_date AS listed_in, name_key,
           count(*) / max(batch_rows) AS share
    FROM category_values JOIN batches USING (source_extracted_date)
    GROUP BY ALL
), newer AS (
    SELECT * FROM shares JOIN batches ON listed_in = source_extracted_date
    WHERE previous_date IS NOT NULL
), older AS (
    SELECT * FROM shares JOIN batches ON listed_in = previous_date
)
SELECT lookup, source_extracted_date,
       count(*) FILTER (name_key <> '' AND older.share IS NULL) AS names_added,
       count(*) FILTER (name_key <> '' AND newer.share IS NULL) AS names_gone,
       sum(abs(coalesce(newer.share, 0) - coalesce(older.share, 0))) / 2 AS distance
FROM newer
FULL JOIN older USING (lookup, source_extracted_date, name_key)
GROUP BY ALL
