-- uses: last_changes
SELECT *, NULL::BIGINT AS last_change_id FROM job WHERE id NOT IN (SELECT job_id FROM job_change)
UNION ALL BY NAME
SELECT job_id AS id, change_id AS last_change_id, * EXCLUDE (job_id, change_id, changed_at, op)
FROM last_changes
WHERE op <> 'delete'
