-- uses: project_hierarchy, target_projects
SELECT identifier, count(*) AS project_count, min(id) AS first_project_id, max(id) AS last_project_id,
       count(DISTINCT original.name) AS source_names, count(DISTINCT original.parent_id) AS parent_count
FROM target_projects JOIN project_hierarchy original USING (id)
GROUP BY identifier
HAVING count(identifier) > 1
