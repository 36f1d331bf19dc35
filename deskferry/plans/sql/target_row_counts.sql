-- uses: target_configuration, target_workflows, project_hierarchy, project_modules, project_trackers, target_users
-- uses: group_links, target_members, target_grants, target_issues, target_journals
SELECT 'settings' AS table_name, count(*) AS row_count FROM target_configuration WHERE target_table = 'settings'
UNION ALL SELECT 'trackers', count(*) FROM target_trackers
UNION ALL SELECT 'roles', count(*) FROM target_roles
UNION ALL SELECT 'issue_statuses', count(*) FROM target_statuses
UNION ALL SELECT 'workflows', count(*) FROM target_workflows
UNION ALL SELECT 'projects', count(*) FROM project_hierarchy
UNION ALL SELECT 'enabled_modules', count(*) FROM project_modules
UNION ALL SELECT 'projects_trackers', count(*) FROM project_trackers
UNION ALL SELECT 'users', count(*) FROM target_users
UNION ALL SELECT 'groups_users', count(*) FROM group_links
UNION ALL SELECT 'members', count(*) FROM target_members
UNION ALL SELECT 'member_roles', count(*) FROM target_grants
UNION ALL SELECT 'issues', count(*) FROM target_issues
UNION ALL SELECT 'journals', count(*) FROM target_journals
