-- uses: access_groups, group_links, label_links, new_people
WITH granted AS (SELECT user_id, role_name FROM group_links JOIN access_groups USING (group_id)),
compared AS (
    SELECT old_id, id AS new_id,
           CASE WHEN old_id IN (SELECT user_id FROM label_links WHERE group_name IN ('admin', 'logger')) THEN 'Manager'
                WHEN old_id IN (SELECT user_id FROM label_links WHERE group_name = 'assignee') THEN 'Fixer'
                ELSE 'none' END AS old_role,
           CASE WHEN id IN (SELECT user_id FROM granted WHERE role_name = 'Manager') THEN 'Manager'
                WHEN id IN (SELECT user_id FROM granted WHERE role_name = 'Fixer') THEN 'Fixer'
                ELSE 'none' END AS new_role
    FROM new_people
)
SELECT *, if(old_role = 'none' OR new_role = 'Manager', 'gained', 'lost') AS direction
FROM compared WHERE old_role <> new_role
