-- uses: code_crosswalks, people_crosswalk, project_crosswalk
SELECT kind, old_id, count(*) AS matches, min(new_id) AS lowest
FROM (
    FROM code_crosswalks
    UNION ALL SELECT 'project', * FROM project_crosswalk
    UNION ALL SELECT 'person', * FROM people_crosswalk
)
GROUP BY ALL
