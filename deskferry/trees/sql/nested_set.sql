-- uses: sound_projects
WITH steps AS (
    SELECT id, parent_id, depth, row_number() OVER (ORDER BY moment) AS step
    FROM (SELECT *, unnest([path::HUGEINT[], path::HUGEINT[] || [1::HUGEINT << 64]]) AS moment FROM sound_projects)
)
SELECT id, parent_id, depth, min(step) AS lft, max(step) AS rgt FROM steps GROUP BY ALL
