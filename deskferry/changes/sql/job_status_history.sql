WITH states AS (
    SELECT id AS job_id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id, false AS deleted, status_id,
           assignee_id
    FROM job
    UNION
    SELECT job_id, changed_at, change_id, op = 'delete', if(op = 'delete', NULL, status_id),
           if(op = 'delete', NULL, assignee_id)
    FROM job_change
),
starts AS (
    SELECT * FROM states
    WINDOW timeline AS (PARTITION BY job_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY lag(deleted) OVER timeline IS DISTINCT FROM deleted
         OR lag(status_id) OVER timeline IS DISTINCT FROM status_id
         OR lag(assignee_id) OVER timeline IS DISTINCT FROM assignee_id
)
SELECT job_id, row_number() OVER periods AS period_number, deleted, status_id, assignee_id, changed_at AS valid_from,
       lead(changed_at) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY job_id ORDER BY changed_at NULLS FIRST, change_id)
