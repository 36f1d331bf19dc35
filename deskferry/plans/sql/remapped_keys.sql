-- uses: code_crosswalks, people_crosswalk, project_crosswalk
SELECT job.id AS job_id, tracker.new_id AS tracker_id, project.new_id AS project_id, status.new_id AS status_id,
       priority.new_id AS priority_id, author.new_id AS author_id, assignee.new_id AS assigned_to_id
FROM job
JOIN code_crosswalks tracker ON tracker.kind = 'tracker' AND tracker.old_id = query_type_id
JOIN code_crosswalks status ON status.kind = 'status' AND status.old_id = job.status_id
JOIN code_crosswalks priority ON priority.kind = 'priority' AND priority.old_id = severity_id
JOIN project_crosswalk project ON project.old_id = sweep_id
JOIN people_crosswalk author ON author.old_id = logger_id
JOIN people_crosswalk assignee ON assignee.old_id = assignee_id
