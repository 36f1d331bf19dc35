-- uses: identity_clusters
WITH people AS (
    SELECT person_id,
           first(user_name ORDER BY (user_name <> '') IS NOT TRUE, user_id) AS user_name,
           first(display_name ORDER BY (display_name NOT IN ('', 'demo', 'xxxxxxxx')) IS NOT TRUE, user_id)
               AS display_name,
           first(email_address ORDER BY (email_address <> '') IS NOT TRUE, user_id) AS email_address
    FROM tg_user JOIN identity_clusters USING (user_id)
    GROUP BY person_id
),
links AS (SELECT DISTINCT person_id, group_id FROM user_group JOIN identity_clusters USING (user_id)),
logged AS (SELECT person_id FROM job JOIN identity_clusters ON user_id = logger_id),
assigned AS (SELECT person_id FROM job JOIN identity_clusters ON user_id = assignee_id)
SELECT person_id AS user_id, user_name, display_name, email_address,
       (SELECT count(*) FROM links WHERE links.person_id = people.person_id) AS link_count,
       (SELECT count(*) FROM logged WHERE logged.person_id = people.person_id) AS jobs_logged,
       (SELECT count(*) FROM assigned WHERE assigned.person_id = people.person_id) AS jobs_assigned
FROM people
