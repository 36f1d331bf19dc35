-- uses: access_groups, real_accounts, split_names
SELECT (SELECT max(group_id) FROM access_groups) + row_number() OVER (ORDER BY user_id) AS id,
       coalesce(user_name, '') AS login, firstname, lastname, coalesce(email_address, '') AS mail, 'User' AS type,
       user_id AS old_id
FROM real_accounts JOIN split_names USING (user_id)
