SELECT id AS job_id, min(id) OVER same AS kept_id, count(*) OVER same AS copies
FROM job
WINDOW same AS (
    PARTITION BY topic, description, query_type_id, sweep_id, status_id, severity_id, logger_id, assignee_id,
                 created, closed, resolution
)
QUALIFY id > kept_id
