-- uses: target_issues, target_journals, target_projects, target_statuses, target_trackers, target_users
SELECT job.id AS job_id, issue.id AS issue_id, topic,
       (SELECT name FROM target_trackers WHERE id = issue.tracker_id) AS tracker,
       (SELECT name FROM target_projects WHERE id = issue.project_id) AS project,
       (SELECT name FROM target_statuses WHERE id = issue.status_id) AS status,
       (SELECT name FROM target_base WHERE target_table = 'enumerations' AND id = issue.priority_id) AS priority,
       (SELECT login FROM target_users WHERE id = issue.author_id) AS author,
       (SELECT login FROM target_users WHERE id = issue.assigned_to_id) AS assignee,
       updated_on, notes
FROM job
LEFT JOIN target_issues issue ON issue.job_id = job.id
LEFT JOIN target_journals ON journalized_id = issue.id
