-- uses: project_hierarchy
SELECT id AS project_id, unnest(['issue_tracking', 'time_tracking', 'wiki', 'calendar', 'gantt']) AS name
FROM project_hierarchy
