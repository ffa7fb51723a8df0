-- uses: typed_rows
SELECT * EXCLUDE (loaded_at, app_key, texts, dates, numbers, null_safe_signature, signature)
FROM typed_rows
