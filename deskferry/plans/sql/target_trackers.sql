SELECT id, name FROM target_base WHERE target_table = 'trackers'
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM target_base WHERE target_table = 'trackers') + row_number() OVER (ORDER BY id),
       name
FROM query_type
