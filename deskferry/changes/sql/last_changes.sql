SELECT DISTINCT ON (job_id) * FROM job_change ORDER BY changed_at DESC, change_id DESC
