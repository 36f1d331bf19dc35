-- uses: sound_projects
SELECT *, count(*) OVER (PARTITION BY full_path) > 1 AS ambiguous
FROM (
    SELECT id, path[1] AS root_id, depth, array_to_string([replace(name, '/', '-') FOR name IN names], '/') AS full_path
    FROM sound_projects
)
