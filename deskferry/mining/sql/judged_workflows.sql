-- uses: target_workflows, target_statuses, code_crosswalks
WITH RECURSIVE states AS (
    SELECT *, row_number() OVER in_order AS place,
           last_value(query_type_id) OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS last_type
    FROM (
        SELECT job_id, changed_at, change_id, status_id, query_type_id FROM job_change WHERE op <> 'delete'
        UNION
        SELECT id, NULL, NULL, status_id, query_type_id FROM job
    )
    WINDOW in_order AS (PARTITION BY job_id ORDER BY changed_at NULLS FIRST, change_id)
),
moves AS (
    SELECT job_id, last_type, lag(status_id) OVER (PARTITION BY job_id ORDER BY place) AS moved_from, status_id
    FROM states
    WHERE status_id IS NOT NULL
),
made AS (
    SELECT tracker.new_id AS tracker_id, origin.new_id AS old_status_id, destination.new_id AS new_status_id,
           count(DISTINCT job_id) AS jobs
    FROM moves
    JOIN code_crosswalks tracker ON tracker.kind = 'tracker' AND tracker.old_id = last_type
    JOIN code_crosswalks origin ON origin.kind = 'status' AND origin.old_id = moved_from
    JOIN code_crosswalks destination ON destination.kind = 'status' AND destination.old_id = status_id
    WHERE moved_from <> status_id
    GROUP BY ALL
),
closed AS (SELECT id FROM target_statuses WHERE is_closed = 't'),
walks AS (
    SELECT tracker_id, old_status_id AS start_id, old_status_id AS end_id FROM target_workflows
    UNION
    SELECT made.tracker_id, start_id, new_status_id
    FROM walks JOIN made ON made.tracker_id = walks.tracker_id AND old_status_id = end_id AND jobs >= 5
)
SELECT workflow.*, coalesce(made.jobs, 0) AS jobs,
       CASE WHEN made.jobs >= 5 THEN 'observed'
            WHEN workflow.new_status_id IN (FROM closed) AND NOT EXISTS (
                FROM walks JOIN closed ON id = end_id
                WHERE walks.tracker_id = workflow.tracker_id AND start_id = workflow.old_status_id
            ) THEN 'way out'
       END AS reason
FROM target_workflows workflow
LEFT JOIN made USING (tracker_id, old_status_id, new_status_id)
