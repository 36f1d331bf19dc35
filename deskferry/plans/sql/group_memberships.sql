-- uses: access_groups, project_hierarchy
SELECT id AS project_id, group_id, group_name FROM project_hierarchy JOIN access_groups ON role_name IS NOT NULL
