-- uses: job_times
SELECT id AS job_id, 'closed_without_date' AS conflict FROM job WHERE status_id > 4 AND closed IS NULL
UNION ALL SELECT id, 'closed_without_resolution' FROM job WHERE status_id > 4 AND coalesce(resolution, '') = ''
UNION ALL SELECT id, 'open_with_date' FROM job WHERE status_id < 5 AND closed IS NOT NULL
UNION ALL SELECT id, 'open_with_resolution' FROM job WHERE status_id < 5 AND resolution <> ''
UNION ALL SELECT job_id, 'closed_before_created' FROM job_times WHERE closed_on < created_on
