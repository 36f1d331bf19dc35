WITH RECURSIVE states AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY changed_at NULLS FIRST, change_id) AS place
    FROM (
        SELECT job_id, changed_at, change_id, status_id, query_type_id FROM job_change WHERE op <> 'delete'
        UNION
        SELECT id, NULL, NULL, status_id, query_type_id FROM job WHERE id IN (SELECT job_id FROM job_change)
    )
),
history AS (
    SELECT job_id, place, status_id
    FROM states
    WHERE status_id IS NOT NULL
    QUALIFY status_id IS DISTINCT FROM lag(status_id) OVER (PARTITION BY job_id ORDER BY place)
),
grouped AS (
    SELECT *, count(*) OVER (PARTITION BY query_type_id) AS group_jobs
    FROM (SELECT job_id, last(query_type_id ORDER BY place) AS query_type_id FROM states GROUP BY job_id)
    WHERE job_id IN (SELECT job_id FROM history)
),
followed AS (
    SELECT job_id, query_type_id, group_jobs, []::BIGINT[] AS statuses, 0::BIGINT AS reached FROM grouped
    UNION ALL
    SELECT job_id, query_type_id, group_jobs, statuses || [status_id], min(place)
    FROM followed JOIN history USING (job_id)
    WHERE place > reached
    GROUP BY job_id, query_type_id, group_jobs, statuses, status_id
    QUALIFY count(*) OVER (PARTITION BY query_type_id, statuses, status_id) >= greatest(5, group_jobs / 100)
)
SELECT query_type_id, array_to_string(statuses, '>') AS path, len(statuses) AS status_count, count(*) AS support,
       group_jobs
FROM followed
WHERE len(statuses) > 1
GROUP BY query_type_id, statuses, group_jobs
