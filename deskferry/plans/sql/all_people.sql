-- uses: access_groups, target_users
SELECT * FROM target_users WHERE id NOT IN (SELECT group_id FROM access_groups)
