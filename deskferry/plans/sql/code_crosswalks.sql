-- uses: target_statuses, target_trackers
SELECT 'status' AS kind, job_status.id AS old_id, target_statuses.id AS new_id
FROM (VALUES ('Logged', 'New'),
             ('Allocated', 'Allocated'),
             ('In Progress', 'In Progress'),
             ('Awaiting Info', 'Feedback'),
             ('Cancelled', 'Rejected'),
             ('Resolved', 'Resolved'),
             ('Unresolved', 'Unresolved')) pair (old_name, new_name)
JOIN job_status ON job_status.name = old_name
JOIN target_statuses ON target_statuses.name = new_name
UNION ALL
SELECT 'priority', severity.id, target_base.id
FROM (VALUES ('Critical', 'Immediate'),
             ('Urgent', 'Urgent'),
             ('Normal', 'Normal'),
             ('Low', 'Low')) pair (old_name, new_name)
JOIN severity ON severity.name = old_name
JOIN target_base ON target_base.name = new_name AND target_table = 'enumerations' AND type = 'IssuePriority'
UNION ALL
SELECT 'tracker', query_type.id, target_trackers.id FROM query_type JOIN target_trackers USING (name)
