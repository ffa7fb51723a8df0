-- uses: members, member_ids, held_ids
SELECT job_app_id, job_app_src_sys_id, job_app_sub_src_sys_id, lookup,
       held_ids.member_id AS old_id, member_ids.member_id AS new_id
FROM held_ids
JOIN members USING (lookup, member_id)
JOIN member_ids USING (lookup, name_key)
WHERE old_id <> new_id
