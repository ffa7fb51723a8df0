-- uses: category_values, members
WITH unseen AS (
    SELECT lookup, name_key, count(*) AS row_count
    FROM category_values
    ANTI JOIN members USING (lookup, name_key)
    WHERE name_key <> ''
    GROUP BY ALL
), compared AS (
    -- DuckDB measures edits in bytes, so each pair's wider characters are first mapped to the
    -- lower-case letters, which folded names do not hold.
    SELECT lookup, u.name_key, member_id,
           array_to_string(list_distinct(
               regexp_extract_all(u.name_key || m.name_key, '[^\x00-\x7f]')), '') AS wide,
           levenshtein(translate(u.name_key, coalesce(wide, ''), 'abcdefghijklmnopqrstuvwxyz'),
                       translate(m.name_key, coalesce(wide, ''), 'abcdefghijklmnopqrstuvwxyz'))
               AS distance
    FROM unseen AS u
    JOIN members AS m USING (lookup)
    WHERE m.name_key <> '' AND abs(length(u.name_key) - length(m.name_key)) <= 2
)
SELECT lookup, name_key, row_count, member_id, distance::INTEGER AS distance
FROM unseen
LEFT JOIN (SELECT * FROM compared WHERE distance <= 2) USING (lookup, name_key)
QUALIFY row_number() OVER (PARTITION BY lookup, name_key ORDER BY distance, member_id) = 1
