-- uses: added_users
SELECT id, login, firstname, lastname, mail, type FROM target_base WHERE target_table = 'users'
UNION ALL
SELECT * FROM added_users
