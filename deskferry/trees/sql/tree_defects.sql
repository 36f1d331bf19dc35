-- uses: project_closure
WITH furthest AS (
    SELECT descendant_id, arg_max(ancestor_id, distance) AS last_id FROM project_closure GROUP BY descendant_id
),
-- The link that leads on from the furthest ancestor is missing, or leads back to where the cycle was entered.
broken AS (SELECT descendant_id AS id, last_id, parent_id AS next_id FROM furthest JOIN project_tree ON id = last_id),
lowest AS (SELECT descendant_id AS next_id, min(ancestor_id) AS lowest_id FROM project_closure GROUP BY descendant_id)
SELECT id,
       CASE WHEN lowest_id IS NULL THEN if(id = last_id, 'missing_parent', 'below_missing_parent')
            ELSE if(id = next_id, 'on_cycle', 'below_cycle') END AS defect,
       coalesce(lowest_id, next_id) AS cause_id
FROM broken LEFT JOIN lowest USING (next_id)
WHERE next_id IS NOT NULL
