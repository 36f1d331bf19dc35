WITH preset AS (SELECT * FROM target_base WHERE target_table = 'issue_statuses')
SELECT id, name, if(name = 'Resolved', 't', is_closed) AS is_closed, position + (position > 1)::INT AS position
FROM preset
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM preset) + nth, name, is_closed, position
FROM (VALUES (1, 'Allocated', 'f', 2), (2, 'Unresolved', 't', 8)) added (nth, name, is_closed, position)
