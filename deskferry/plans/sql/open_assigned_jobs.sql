SELECT id AS job_id, status_id, assignee_id, topic FROM job WHERE status_id < 5 AND assignee_id IS NOT NULL
