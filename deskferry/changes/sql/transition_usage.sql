-- uses: job_status_history
WITH moves AS (
    SELECT lag(status_id) OVER (PARTITION BY job_id ORDER BY period_number) AS moved_from, status_id AS moved_to
    FROM job_status_history
    WHERE status_id IS NOT NULL
)
SELECT origin.id AS old_status_id, destination.id AS new_status_id, count(moved_to) AS transitions
FROM job_status origin
JOIN job_status destination ON origin.id <> destination.id
LEFT JOIN moves ON moved_from = origin.id AND moved_to = destination.id
GROUP BY ALL
