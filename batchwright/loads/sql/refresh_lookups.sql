-- uses: pending_loads, category_values, members
WITH loads AS (
    SELECT lower(target_tbl_name) AS lookup, src_file_date, count_afterwards
    FROM pending_loads WHERE target_tbl_name <> 'JOB_APP'
), staged AS (
    SELECT DISTINCT loads.lookup, src_file_date, name_key
    FROM loads
    JOIN category_values AS v ON v.lookup = loads.lookup AND source_extracted_date = src_file_date
    WHERE name_key <> ''
), inserted AS (
    SELECT lookup, min(src_file_date) AS src_file_date, name_key
    FROM staged ANTI JOIN members USING (lookup, name_key)
    GROUP BY ALL
)
SELECT lookup, src_file_date, count(staged.name_key) AS names_staged,
       count(inserted.name_key) AS names_inserted, count_afterwards AS src_tbl_rec_cnt
FROM loads
LEFT JOIN staged USING (lookup, src_file_date)
LEFT JOIN inserted USING (lookup, src_file_date, name_key)
GROUP BY ALL
