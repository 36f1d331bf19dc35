-- uses: access_groups, group_links, target_users
SELECT id AS user_id, mail, count(group_id) AS link_count,
       coalesce(string_agg(DISTINCT group_name, ',' ORDER BY group_name), '') AS group_names,
       CASE count(DISTINCT group_id) WHEN 0 THEN 'no_group' WHEN 1 THEN 'repeated_link'
            ELSE 'several_groups' END AS problem
FROM target_users LEFT JOIN group_links ON group_links.user_id = id LEFT JOIN access_groups USING (group_id)
WHERE type = 'User' AND id <> 1
GROUP BY id, mail
HAVING link_count <> 1
