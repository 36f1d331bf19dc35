WITH gaps (target_table, behind, names) AS (
    VALUES ('roles', 3, ['Fixer', 'Client']), ('issue_statuses', 1, ['Allocated'])
)
SELECT target_table, id, name, position AS old_position, position + if(position > behind, len(names), 0) AS position
FROM target_base JOIN gaps USING (target_table)
UNION ALL
SELECT target_table, NULL, unnest(names), NULL, behind + generate_subscripts(names, 1) FROM gaps
