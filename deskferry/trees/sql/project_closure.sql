WITH RECURSIVE climb AS (
    SELECT id AS ancestor_id, id AS descendant_id, parent_id, [id] AS visited FROM project_tree
    UNION ALL
    SELECT parent.id, descendant_id, parent.parent_id, visited || [parent.id]
    FROM climb JOIN project_tree parent ON parent.id = climb.parent_id
    WHERE NOT list_contains(visited, parent.id)
)
SELECT ancestor_id, descendant_id, len(visited) - 1 AS distance FROM climb
