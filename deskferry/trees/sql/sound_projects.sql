WITH RECURSIVE descent AS (
    SELECT id, parent_id, [id] AS path, [coalesce(name, '')] AS names FROM project_tree WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, child.parent_id, path || [child.id], names || [coalesce(child.name, '')]
    FROM descent JOIN project_tree child ON child.parent_id = descent.id
)
SELECT *, len(path) - 1 AS depth FROM descent
