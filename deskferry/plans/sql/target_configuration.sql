-- uses: target_trackers, target_roles, target_statuses
SELECT target_table, id, name, value, position, permissions, assignable, is_closed
FROM (
    SELECT 'settings' AS target_table, *
    FROM (VALUES ('default_language', 'en-GB'),
                 ('force_default_language_for_anonymous', '1'),
                 ('force_default_language_for_loggedin', '1')) added (name, value)
    UNION ALL BY NAME SELECT 'trackers' AS target_table, * FROM target_trackers
    UNION ALL BY NAME SELECT 'roles' AS target_table, * FROM target_roles
    UNION ALL BY NAME SELECT 'issue_statuses' AS target_table, * FROM target_statuses
)
