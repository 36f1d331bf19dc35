-- uses: project_hierarchy, target_roles
SELECT project.id AS project_id, manager.id AS role_id
FROM project_hierarchy project JOIN target_roles manager ON manager.name = 'Manager'
