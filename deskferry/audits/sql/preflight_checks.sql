WITH project_names AS (SELECT name FROM survey UNION ALL SELECT name FROM sweep),
counted (check_name, violations) AS (
    SELECT 'project_names_unique', count(*)
    FROM (SELECT name FROM project_names WHERE name <> 'n/a' GROUP BY name HAVING count(*) > 1)
    UNION ALL SELECT 'one_na_survey', abs(1 - count(*)) FROM survey WHERE name = 'n/a'
    UNION ALL SELECT 'root_name_free', count(*) FROM project_names WHERE name = 'Tickets'
    UNION ALL SELECT 'one_without_mail', greatest(0, count(*) - 1) FROM tg_user WHERE coalesce(email_address, '') = ''
    UNION ALL SELECT 'mails_unique', count(*)
    FROM (SELECT email_address FROM tg_user GROUP BY email_address HAVING count(email_address) > 1)
    UNION ALL SELECT 'tracker_names_new', count(*)
    FROM query_type WHERE name IN (SELECT name FROM target_base WHERE target_table = 'trackers')
    UNION ALL SELECT 'default_trackers', count(*) FROM target_base WHERE target_table = 'trackers' AND id > 3
    UNION ALL SELECT 'roles_present', count(*)
    FROM (SELECT unnest(['Manager', 'Anonymous']) EXCEPT SELECT name FROM target_base WHERE target_table = 'roles')
    UNION ALL SELECT 'closed_status_ids', count(*)
    FROM job_status WHERE (id > 4) <> (coalesce(name, '') IN ('Cancelled', 'Resolved', 'Unresolved'))
)
SELECT *, violations = 0 AS passed FROM counted
