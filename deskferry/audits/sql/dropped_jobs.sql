-- uses: key_matches, orphan_references
WITH held (job_id, place, column_name, kind, old_id) AS (
    SELECT id, 1, 'query_type_id', 'tracker', query_type_id FROM job
    UNION ALL SELECT id, 2, 'sweep_id', 'project', sweep_id FROM job
    UNION ALL SELECT id, 3, 'status_id', 'status', status_id FROM job
    UNION ALL SELECT id, 4, 'severity_id', 'priority', severity_id FROM job
    UNION ALL SELECT id, 5, 'logger_id', 'person', logger_id FROM job
    UNION ALL SELECT id, 6, 'assignee_id', 'person', assignee_id FROM job
),
failed AS (
    SELECT job_id, place, column_name,
           CASE WHEN old_id IS NULL THEN 'null' WHEN missing_id IS NOT NULL THEN 'unknown'
                ELSE 'unmapped' END AS failure
    FROM (FROM held ANTI JOIN key_matches USING (kind, old_id))
    LEFT JOIN orphan_references ON reference = 'job.' || column_name AND missing_id = old_id
)
SELECT job_id, string_agg(column_name || ':' || failure, ',' ORDER BY place) AS reasons, count(*) AS reason_count
FROM failed
GROUP BY job_id
