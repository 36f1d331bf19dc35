-- uses: access_groups, project_hierarchy, staff_links, target_users
WITH principals AS (
    SELECT group_id AS user_id, false AS is_person FROM access_groups WHERE role_name IS NOT NULL
    UNION
    SELECT user_id, true FROM staff_links JOIN target_users ON id = user_id WHERE type = 'User'
)
SELECT row_number() OVER (ORDER BY is_person, user_id, project.id) AS id, user_id, project.id AS project_id
FROM principals, project_hierarchy project
