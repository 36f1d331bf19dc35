-- uses: clashing_bounds
WITH enclosed AS (
    SELECT own.id, first(around.id ORDER BY around.lft DESC, around.rgt, around.id) AS nearest_id, count(*) AS levels
    FROM live_projects own JOIN live_projects around ON around.lft < own.lft AND around.rgt > own.rgt
    WHERE own.lft < own.rgt
    GROUP BY own.id
),
clashing AS (
    SELECT id, count(*) AS clashes, min(other_id) AS first_clash_id
    FROM (SELECT id, other_id FROM clashing_bounds UNION ALL SELECT other_id, id FROM clashing_bounds)
    GROUP BY id
)
SELECT id, coalesce(lft < rgt, false) AS usable, nearest_id AS bounds_parent_id,
       if(usable, coalesce(levels, 0), NULL) AS depth, if(usable, coalesce(clashes, 0), NULL) AS clash_count,
       first_clash_id, if(usable, nearest_id IS NOT DISTINCT FROM parent_id, NULL) AS agrees
FROM live_projects LEFT JOIN enclosed USING (id) LEFT JOIN clashing USING (id)
