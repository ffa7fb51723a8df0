-- uses: extract_values
SELECT source_extracted_date, column_name, count(*) AS row_count,
       count(*) - count(raw_value) AS null_values,
       count(raw_value) - count(cleaned) AS empty_values,
       count(cleaned) FILTER (starts_with(raw_value, ' ') OR ends_with(raw_value, ' '))
           AS padded_values,
       count(DISTINCT cleaned) AS distinct_values,
       coalesce(max(length(cleaned)), 0)::INTEGER AS max_length
FROM extract_values
GROUP BY ALL
