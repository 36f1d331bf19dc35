-- uses: target_users
SELECT user_id AS old_id, id AS new_id FROM tg_user JOIN target_users ON mail = email_address
UNION
SELECT user_id, id FROM tg_user JOIN target_users ON firstname = 'Name'
WHERE regexp_matches(user_name, '^[Nn][Aa][Mm][Ee] [Nn][Oo][Tt]')
