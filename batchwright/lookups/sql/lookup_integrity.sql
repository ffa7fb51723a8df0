-- uses: members, held_ids
SELECT lookup, member_id, member_name, coalesce(holders, 0) AS applications,
       CASE WHEN member_name IS NULL THEN 'DANGLING'
            WHEN member_id > min(member_id) OVER (PARTITION BY lookup, name_key) THEN 'TWIN'
            WHEN holders IS NULL THEN 'UNUSED'
            ELSE 'USED' END AS state
FROM members
FULL JOIN (
    SELECT lookup, member_id, count(*) AS holders
    FROM held_ids WHERE member_id IS NOT NULL GROUP BY ALL
) USING (lookup, member_id)
