-- uses: project_hierarchy, name_changes
WITH paths AS (SELECT id, [1, parent_id, id][3 - depth:] AS path FROM project_hierarchy),
steps AS (
    SELECT id, row_number() OVER (ORDER BY path || [side]) AS step
    FROM paths, (VALUES (0), (9223372036854775807)) entering_and_leaving (side)
)
SELECT id, new_name AS name, new_name AS identifier, parent_id, if(depth > 0, 't', NULL) AS inherit_members, lft, rgt
FROM project_hierarchy
JOIN (SELECT id, min(step) AS lft, max(step) AS rgt FROM steps GROUP BY id) USING (id)
LEFT JOIN name_changes ON old_name = project_hierarchy.name
