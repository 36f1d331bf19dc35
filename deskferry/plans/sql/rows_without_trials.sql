WITH RECURSIVE members AS (FROM live_access WHERE target_table = 'members'),
grants AS (FROM live_access WHERE target_table = 'member_roles'),
gone_projects AS (
    SELECT id FROM live_projects WHERE parent_id IS NULL AND name = 'Tickets'
    UNION
    SELECT child.id FROM live_projects child JOIN gone_projects ON child.parent_id = gone_projects.id
),
gone_members AS (SELECT id FROM members WHERE project_id IN (FROM gone_projects)),
gone_issues AS (SELECT id FROM live_issues WHERE project_id IN (FROM gone_projects)),
gone_grants AS (
    SELECT id FROM grants WHERE member_id IN (FROM gone_members)
    UNION
    SELECT heir.id FROM grants heir JOIN gone_grants ON heir.inherited_from = gone_grants.id
),
freed AS (SELECT DISTINCT unnest([lft, rgt]) AS bound FROM live_projects SEMI JOIN gone_projects USING (id))
SELECT 'projects' AS table_name, id,
       kept.lft - (SELECT count(*) FROM freed WHERE bound < kept.lft) AS lft,
       kept.rgt - (SELECT count(*) FROM freed WHERE bound < kept.rgt) AS rgt
FROM live_projects kept ANTI JOIN gone_projects USING (id)
UNION ALL SELECT 'issues', id, lft, rgt FROM live_issues ANTI JOIN gone_issues USING (id)
UNION ALL SELECT 'members', id, NULL, NULL FROM members ANTI JOIN gone_members USING (id)
UNION ALL SELECT 'member_roles', id, NULL, NULL FROM grants ANTI JOIN gone_grants USING (id)
UNION ALL SELECT 'journals', journalized_id, NULL, NULL FROM live_journals ANTI JOIN gone_issues ON id = journalized_id
