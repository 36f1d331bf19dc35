-- uses: code_crosswalks, issue_texts, job_branches, nearest_projects, people_crosswalk, project_crosswalk
WITH adoptions AS (SELECT sweep_id, project_id FROM nearest_projects WHERE ties = 1),
project AS (
    SELECT sweep_id AS old_id, project_id AS new_id, true AS adopted FROM adoptions
    UNION ALL
    SELECT old_id, new_id + (SELECT coalesce(max(id), 0) FROM live_projects), false
    FROM project_crosswalk ANTI JOIN adoptions ON sweep_id = old_id
)
SELECT (SELECT coalesce(max(id), 0) FROM live_issues) + row_number() OVER (
           ORDER BY branch, job.id, tracker.new_id, project.new_id, status.new_id, priority.new_id, author.new_id,
                    assignee.new_id
       ) AS id,
       tracker.new_id AS tracker_id, project.new_id AS project_id, subject, adopted
FROM job
JOIN job_branches ON job_branches.job_id = job.id
JOIN issue_texts ON issue_texts.job_id = job.id
JOIN code_crosswalks tracker ON tracker.kind = 'tracker' AND tracker.old_id = query_type_id
JOIN code_crosswalks status ON status.kind = 'status' AND status.old_id = job.status_id
JOIN code_crosswalks priority ON priority.kind = 'priority' AND priority.old_id = severity_id
JOIN project ON project.old_id = sweep_id
JOIN people_crosswalk author ON author.old_id = logger_id
JOIN people_crosswalk assignee ON assignee.old_id = assignee_id
