-- uses: access_groups, new_people
SELECT * EXCLUDE (old_id) FROM new_people
UNION ALL
SELECT group_id, NULL, NULL, group_name, NULL, 'Group' FROM access_groups
