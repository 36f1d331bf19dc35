WITH RECURSIVE above AS (
    SELECT id, parent_id AS ancestor_id FROM live_projects
    UNION
    SELECT above.id, parent_id FROM above JOIN live_projects ancestor ON ancestor.id = ancestor_id
),
links AS (
    SELECT id, if(
        parent_id IN (SELECT id FROM live_projects)
            AND id <> (SELECT min(ancestor_id) FROM above WHERE above.id = project.id),
        parent_id, NULL
    ) AS parent_id
    FROM live_projects project
),
descent AS (
    SELECT id, parent_id, [id]::HUGEINT[] AS path FROM links WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, child.parent_id, path || [child.id::HUGEINT]
    FROM descent JOIN links child ON child.parent_id = descent.id
),
steps AS (
    SELECT id, parent_id, row_number() OVER (ORDER BY moment) AS step
    FROM (SELECT *, unnest([path, path || [1::HUGEINT << 64]]) AS moment FROM descent)
),
issues AS (SELECT id, project_id FROM live_issues WHERE project_id IN (SELECT id FROM live_projects)),
members AS (
    SELECT id, project_id, min(id) OVER (PARTITION BY user_id, project_id) AS kept_id
    FROM live_access
    WHERE target_table = 'members' AND project_id IN (SELECT id FROM live_projects)
        AND user_id IN (SELECT id FROM target_base WHERE target_table = 'users')
),
grants AS (
    SELECT given.id, kept_id, role_id, inherited_from
    FROM live_access given JOIN members ON members.id = member_id
    WHERE target_table = 'member_roles' AND role_id IN (SELECT id FROM target_base WHERE target_table = 'roles')
),
founded AS (
    FROM grants WHERE inherited_from IS NULL
    UNION ALL
    SELECT heir.* FROM grants heir JOIN founded ON heir.inherited_from = founded.id AND heir.role_id = founded.role_id
),
listed AS (
    SELECT 'projects' AS table_name, id, parent_id, min(step) AS lft, max(step) AS rgt FROM steps GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'members' AS table_name, id, project_id FROM members WHERE id = kept_id
    UNION ALL BY NAME
    SELECT 'member_roles' AS table_name, id, kept_id AS member_id, inherited_from FROM founded
    UNION ALL BY NAME
    SELECT 'issues' AS table_name, id, project_id, 2 * id - 1 AS lft, 2 * id AS rgt FROM issues
    UNION ALL BY NAME
    SELECT 'journals' AS table_name, id FROM live_journals JOIN issues ON id = journalized_id
)
SELECT table_name, id, parent_id, project_id, member_id, inherited_from, lft, rgt FROM listed
