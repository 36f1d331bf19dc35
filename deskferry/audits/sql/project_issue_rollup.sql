-- uses: issue_facts, target_projects
SELECT project.id AS project_id, project.name, count(issue.id) FILTER (below.id = project.id) AS own_issues,
       count(issue.id) AS total_issues, count(*) FILTER (is_open) AS open_issues, max(updated_on) AS last_updated_on
FROM target_projects project
JOIN target_projects below ON below.lft BETWEEN project.lft AND project.rgt
LEFT JOIN issue_facts issue ON issue.project_id = below.id
GROUP BY project.id, project.name
