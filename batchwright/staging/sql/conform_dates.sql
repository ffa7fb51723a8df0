-- uses: conformed_rows
SELECT row_id, COLUMNS('^(job|expect).*_date$'),
       len([name FOR name IN bad_columns IF name LIKE '%date%'])::INTEGER AS bad_values
FROM conformed_rows
