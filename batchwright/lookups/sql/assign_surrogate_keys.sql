-- uses: category_values, members
SELECT *,
       row_number() OVER (PARTITION BY lookup ORDER BY first_batch, name_key)
       + (SELECT greatest(max(member_id), 0) FROM members WHERE members.lookup = unseen.lookup)
           AS member_id
FROM (
    SELECT lookup, name_key, min(source_extracted_date) AS first_batch,
           first(spelling ORDER BY source_extracted_date, spelling) AS member_name
    FROM category_values
    ANTI JOIN members USING (lookup, name_key)
    WHERE name_key <> ''
    GROUP BY ALL
) AS unseen
