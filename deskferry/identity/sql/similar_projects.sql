-- uses: target_projects
WITH names AS (
    SELECT 'sweep' AS origin, id, name FROM sweep
    UNION ALL SELECT 'live', id, name FROM live_projects
    UNION ALL SELECT 'migrated', id, name FROM target_projects
),
words AS (
    SELECT DISTINCT origin, id, unnest(regexp_extract_all(
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{L}\p{Nd}]+'
    )) AS word
    FROM names
),
sized AS (SELECT *, count(*) OVER (PARTITION BY origin, id) AS size FROM words),
pairs AS (
    SELECT own.id AS sweep_id, project.origin, project.id AS project_id, count(*) AS shared_words,
           any_value(own.size + project.size) - count(*) AS all_words
    FROM sized own JOIN sized project USING (word)
    WHERE own.origin = 'sweep' AND project.origin <> 'sweep'
    GROUP BY own.id, project.origin, project.id
)
SELECT sweep_id, origin, project_id, shared_words, shared_words / all_words AS similarity,
       shared_words / all_words = max(shared_words / all_words) OVER (PARTITION BY sweep_id, origin) AS best
FROM pairs
WHERE 5 * shared_words >= 3 * all_words
