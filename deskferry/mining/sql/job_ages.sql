-- uses: job_times
SELECT severity_id, sweep_id, status_id >= 5 AS is_closed,
       date_diff('second', created_on, if(is_closed, closed_on, TIMESTAMP '2025-01-01')) AS age_seconds
FROM job JOIN job_times ON job_id = id
WHERE status_id IS NOT NULL AND created_on <= TIMESTAMP '2025-01-01' AND age_seconds >= 0
