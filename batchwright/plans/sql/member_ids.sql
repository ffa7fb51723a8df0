-- The id that each folded name resolves to.
-- uses: members
SELECT lookup, name_key, min(member_id) AS member_id
FROM members
GROUP BY ALL
