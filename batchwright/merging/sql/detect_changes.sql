-- uses: newest_rows, home_rows
WITH sides AS (
    SELECT true AS is_stored, * FROM home_rows
    UNION ALL BY NAME
    SELECT false AS is_stored, * FROM newest_rows
), cells AS (
    SELECT *, upper(trim(value, ' ')) AS folded,
           CASE WHEN regexp_matches(column_name, '_date$') THEN '1900-01-01'
                WHEN regexp_matches(column_name, '_local$') THEN '0.0000'
                WHEN regexp_matches(column_name, '(_typ_id|_flag|_cnt)$') THEN '0'
                ELSE '' END AS fallback
    FROM (
        SELECT is_stored, app_key, job_app_id,
               COLUMNS('(cand|reqn|emp|typ)_id$|^(job|expect).*_date$|_(code|flag|cnt|local)$')
                   ::VARCHAR
        FROM sides
    )
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (is_stored, app_key, job_app_id))))
)
SELECT h.job_app_id, column_name, h.value AS old_value, s.value AS new_value,
       coalesce(h.folded, h.fallback) <> coalesce(s.folded, s.fallback) AS triggers_update
FROM cells AS h
JOIN cells AS s USING (app_key, column_name)
WHERE h.is_stored AND NOT s.is_stored AND h.folded IS DISTINCT FROM s.folded
