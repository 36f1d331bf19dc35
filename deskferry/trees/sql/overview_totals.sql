WITH RECURSIVE descent AS (
    SELECT id, [id] AS path FROM live_projects
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM live_projects)
    UNION ALL
    SELECT child.id, path || [child.id] FROM descent JOIN live_projects child ON child.parent_id = descent.id
),
filed AS (
    SELECT project_id, project.lft, path
    FROM live_issues JOIN live_projects project ON project.id = project_id LEFT JOIN descent ON descent.id = project_id
),
totals AS (
    SELECT id, (SELECT count(*) FROM filed WHERE project_id = own.id) AS own_issues,
           if(lft < rgt, (SELECT count(*) FROM filed WHERE filed.lft BETWEEN own.lft AND own.rgt), NULL) AS by_bounds,
           if(id IN (SELECT id FROM descent), (SELECT count(*) FROM filed WHERE own.id IN path), NULL) AS by_links
    FROM live_projects own
)
SELECT *, by_bounds - by_links AS difference FROM totals
