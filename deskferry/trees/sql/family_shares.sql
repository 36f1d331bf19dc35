SELECT parent_id, count(*) AS children, (SELECT count(*) FROM project_tree) AS total_nodes
FROM project_tree GROUP BY parent_id
