-- uses: issue_facts, job_times
SELECT job.status_id, job_status.name AS status_name, count(DISTINCT job.id) AS source_jobs,
       count(DISTINCT issue.job_id) AS migrated_jobs, count(*) FILTER (is_open) AS open_issues,
       count(*) FILTER (NOT is_open) AS closed_issues,
       count(DISTINCT issue.job_id)
           FILTER (closed_on IS NOT NULL AND closed_on IS DISTINCT FROM updated_on) AS dates_lost
FROM job
JOIN job_times ON job_times.job_id = job.id
LEFT JOIN issue_facts issue ON issue.job_id = job.id
LEFT JOIN job_status ON job_status.id = job.status_id
GROUP BY job.status_id, job_status.name
