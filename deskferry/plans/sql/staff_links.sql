-- uses: access_groups, group_links
SELECT group_id, user_id FROM group_links JOIN access_groups USING (group_id) WHERE role_name IS NOT NULL
