-- uses: pending_loads, category_values, members
SELECT lookup, source_extracted_date, reason, count(DISTINCT name_key) AS unseen_names,
       count(name_key) AS unseen_rows
FROM (
    SELECT lower(target_tbl_name) AS lookup, src_file_date AS source_extracted_date, reason
    FROM pending_loads
    SEMI JOIN (SELECT * FROM etl_control WHERE target_tbl_name = 'JOB_APP')
        USING (src_tbl_name, src_file_date)
    WHERE target_tbl_name <> 'JOB_APP'
)
LEFT JOIN (
    SELECT * FROM category_values ANTI JOIN members USING (lookup, name_key) WHERE name_key <> ''
) USING (lookup, source_extracted_date)
GROUP BY ALL
