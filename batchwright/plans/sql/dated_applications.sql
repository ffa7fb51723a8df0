-- The stored applications with null in place of the 1900-01-01 placeholder.
SELECT COLUMNS(lambda name: NOT ends_with(name, '_date')),
       nullif(COLUMNS('^.*_date$'), DATE '1900-01-01') AS '\0'
FROM job_app
