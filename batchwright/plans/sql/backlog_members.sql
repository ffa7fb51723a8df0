-- The members that the lookups gain while the backlog loads, and the batch that brings each.
-- uses: category_values, members, pending_loads, backlog_dates
SELECT lookup, name_key, min(src_file_date) AS since,
       (SELECT greatest(max(member_id), 0) FROM members AS m WHERE m.lookup = v.lookup)
           + row_number() OVER (PARTITION BY lookup ORDER BY min(src_file_date), name_key)
           AS member_id
FROM category_values AS v
JOIN pending_loads ON target_tbl_name = upper(lookup) AND src_file_date = source_extracted_date
SEMI JOIN backlog_dates USING (src_file_date)
ANTI JOIN members USING (lookup, name_key)
WHERE name_key <> ''
GROUP BY lookup, name_key
