-- uses: dated_applications
WITH offers AS (
    SELECT job_offr_sent_date AS sent_on,
           least(job_offr_accpt_date, job_offr_decln_date, job_offr_rescind_date) AS answered_on,
           CASE WHEN answered_on IS NOT NULL THEN greatest(answered_on, sent_on) END AS closed_on
    FROM dated_applications
    WHERE sent_on IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(sent_on), max(sent_on), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM offers
)
SELECT calendar_day,
       count(*) FILTER (sent_on = calendar_day) AS sent,
       count(*) FILTER (closed_on = calendar_day) AS closed,
       count(*) FILTER (closed_on IS NULL OR closed_on > calendar_day) AS open_offers
FROM days
JOIN offers ON sent_on <= calendar_day
GROUP BY calendar_day
