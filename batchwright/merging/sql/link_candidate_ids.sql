-- uses: conformed_rows
WITH RECURSIVE seen AS (
    SELECT DISTINCT nullif(app_key, '') AS app_key, upper(trim(cand_id, ' ')) AS cand_key
    FROM conformed_rows WHERE cand_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.cand_key AS near, b.cand_key AS far
    FROM seen AS a JOIN seen AS b USING (app_key)
), reach AS (
    SELECT cand_key, cand_key AS reached FROM seen
    UNION
    SELECT cand_key, far FROM reach JOIN links ON reached = near
)
SELECT cand_key, min(reached) AS person_key, count(*) AS person_ids
FROM reach
GROUP BY cand_key
