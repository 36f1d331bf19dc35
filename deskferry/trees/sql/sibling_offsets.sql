WITH parents AS (
    SELECT id, parent_id, (SELECT count(*) FROM project_tree child WHERE child.parent_id = node.id) AS children
    FROM project_tree node
)
SELECT id, parent_id, row_number() OVER siblings - 1 AS siblings_before,
       (sum(children) OVER siblings - children)::BIGINT AS children_before,
       (sum(children) OVER siblings)::BIGINT AS children_through, count(*) OVER () AS total_nodes
FROM parents
WINDOW siblings AS (PARTITION BY parent_id ORDER BY id)
