-- Each distinct extract row's values, read by their rules. The result is given as text.
-- uses: extract_values
SELECT row_id, source_extracted_date, column_name, raw_value, cleaned, kind, width,
       CASE kind
           WHEN 'text' THEN left(cleaned, width)
           WHEN 'code' THEN rpad(cleaned, width, ' ')
           WHEN 'category' THEN upper(cleaned)
           WHEN 'employee' THEN
               CASE WHEN regexp_full_match(cleaned, '[0-9]+') THEN cleaned
                    ELSE nullif(regexp_extract(cleaned, '\(([0-9]+)\)$', 1), '') END
           WHEN 'flag' THEN
               CASE WHEN upper(cleaned) IN ('YES', 'TRUE') THEN '1'
                    WHEN upper(cleaned) IN ('NO', 'FALSE') THEN '0' END
           WHEN 'date' THEN CASE WHEN year(day) >= 1 THEN day::VARCHAR END
           WHEN 'smallint' THEN TRY_CAST(whole_number AS SMALLINT)::VARCHAR
           WHEN 'int' THEN TRY_CAST(whole_number AS INTEGER)::VARCHAR
           WHEN 'decimal' THEN amount::VARCHAR
           WHEN 'money' THEN CASE WHEN abs(amount) <= 922337203685477.5807 THEN amount::VARCHAR END
       END AS result,
       kind IN ('date', 'smallint', 'int', 'decimal') AND cleaned IS NOT NULL AND result IS NULL
           AS is_bad
FROM (
    SELECT *,
           CASE WHEN column_name LIKE '%\_id' ESCAPE '\' THEN 'text'
                WHEN column_name LIKE '%currency%' THEN 'code'
                WHEN column_name LIKE '%date%' THEN 'date'
                WHEN column_name LIKE 'allowance%' THEN 'money'
                WHEN regexp_matches(column_name, '(flag|required|eligibility)$') THEN 'flag'
                WHEN regexp_matches(column_name, '(base|bonus)$') THEN 'decimal'
                WHEN column_name IN ('reports_to_manager', 'referred_by') THEN 'employee'
                WHEN column_name = 'src_avenue_value' THEN 'smallint'
                WHEN column_name = 'offer_options' THEN 'int'
                ELSE 'category' END AS kind,
           CASE WHEN column_name = 'req_id' THEN 100
                WHEN column_name = 'job_profile_id' THEN 50
                WHEN kind = 'text' THEN 510
                WHEN kind = 'code' THEN 3 END AS width,
           CASE WHEN kind = 'date' THEN try_strptime(
               regexp_extract(cleaned,
                   '^(\d{4}-\d{2}-\d{2}|\d{8}|\d{1,2}/\d{1,2}/\d{4})'
                   || '([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
                   || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?$', 1),
               ['%Y-%m-%d', '%Y%m%d', '%m/%d/%Y'])::DATE END AS day,
           regexp_extract(cleaned, '^[+-]?\d+$') AS whole_number,
           CASE kind
               WHEN 'decimal' THEN cleaned
               WHEN 'money' THEN regexp_replace(replace(cleaned, ',', ''), '^([+-]?)[$€£¥]', '\1')
           END AS bare_amount,
           CASE WHEN regexp_full_match(bare_amount, '[+-]?(\d+\.?\d*|\.\d+)')
                THEN TRY_CAST(round(TRY_CAST(regexp_replace(bare_amount, '(\.\d{5})\d+', '\1')
                                             AS DECIMAL(38, 5)), 4) AS DECIMAL(19, 4))
           END AS amount
    FROM (SELECT DISTINCT * FROM extract_values)
)
