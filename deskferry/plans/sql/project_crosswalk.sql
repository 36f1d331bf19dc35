-- uses: project_hierarchy
SELECT sweep.id AS old_id, project_hierarchy.id AS new_id FROM sweep JOIN project_hierarchy USING (name)
