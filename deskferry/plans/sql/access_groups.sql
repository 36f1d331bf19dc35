SELECT (SELECT coalesce(max(id), 0) FROM target_base WHERE target_table = 'users') + nth AS group_id, group_name,
       role_name
FROM (VALUES (1, 'Tickets-clients-ext', NULL),
             (2, 'Tickets-clients-ioe', NULL),
             (3, 'Tickets-fixers', 'Fixer'),
             (4, 'Tickets-managers', 'Manager'),
             (5, 'Tickets-admin', 'Manager')) added (nth, group_name, role_name)
