-- uses: category_values, member_ids
SELECT lookup, source_extracted_date, name_key, count(*) AS row_count,
       count(DISTINCT spelling) AS spellings, min(spelling) AS smallest_spelling,
       count(member_id) > 0 AS is_known
FROM category_values
LEFT JOIN member_ids USING (lookup, name_key)
WHERE name_key <> ''
GROUP BY ALL
