-- uses: access_groups, label_links, target_users
WITH held AS (
    SELECT id, group_name AS label
    FROM target_users JOIN label_links ON email_address = mail
    WHERE regexp_matches(mail, '@[Ii][Oo][Ee]')
),
admins AS (SELECT id FROM held WHERE regexp_matches(label, '[Aa][Dd][Mm][Ii][Nn]')),
loggers AS (SELECT id FROM held WHERE regexp_matches(label, '[Ll][Oo][Gg][Gg][Ee][Rr]')),
assignees AS (SELECT id FROM held WHERE regexp_matches(label, '[Aa][Ss][Ss][Ii][Gg][Nn][Ee][Ee]')),
earned AS (
    SELECT id, 'Tickets-clients-ext' AS group_name
    FROM target_users
    WHERE type = 'User' AND id <> 1 AND NOT regexp_matches(mail, '@[Ii][Oo][Ee]')
    UNION ALL SELECT id, 'Tickets-clients-ioe' FROM held GROUP BY id HAVING list(label) = ['client']
    UNION ALL SELECT id, 'Tickets-fixers' FROM (FROM assignees EXCEPT FROM loggers)
    UNION ALL SELECT id, 'Tickets-managers' FROM (FROM loggers EXCEPT FROM admins)
    UNION ALL SELECT id, 'Tickets-admin' FROM held WHERE label = 'admin'
)
SELECT group_id, id AS user_id FROM earned JOIN access_groups USING (group_name)
