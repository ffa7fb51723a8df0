-- uses: latest_per_batch
SELECT app_key, row_id, source_extracted_date, coalesce(job_offr_stat_typ_name, '') AS status,
       job_app_update_date, job_offr_base_amt_local,
       min(source_extracted_date) OVER listings AS first_batch, count(*) OVER listings AS batches
FROM latest_per_batch
WINDOW listings AS (PARTITION BY app_key)
QUALIFY source_extracted_date = max(source_extracted_date) OVER listings
