-- uses: dated_applications
SELECT sent_month, outcome, decline_reason, count(*) AS offers,
       count(*) / sum(count(*)) OVER (PARTITION BY sent_month) AS share,
       avg(decided_on - job_offr_sent_date) AS mean_days
FROM (
    SELECT job_offr_sent_date, strftime(job_offr_sent_date, '%Y-%m') AS sent_month,
           CASE WHEN job_offr_rescind_date IS NOT NULL THEN 'RESCINDED'
                WHEN job_offr_decln_date IS NOT NULL THEN 'DECLINED'
                WHEN job_offr_accpt_date IS NOT NULL THEN 'ACCEPTED'
                ELSE 'OPEN' END AS outcome,
           CASE outcome WHEN 'RESCINDED' THEN job_offr_rescind_date
                        WHEN 'DECLINED' THEN job_offr_decln_date
                        WHEN 'ACCEPTED' THEN job_offr_accpt_date END AS decided_on,
           coalesce(CASE WHEN outcome = 'DECLINED'
                         THEN upper(trim(job_offr_decln_reasn_typ_name, ' ')) END, '')
               AS decline_reason
    FROM dated_applications
    LEFT JOIN job_offr_decln_reasn_typ USING (job_offr_decln_reasn_typ_id)
    WHERE job_offr_sent_date IS NOT NULL
)
GROUP BY sent_month, outcome, decline_reason
