SELECT * REPLACE (coalesce(user_name, '') AS user_name, coalesce(email_address, '') AS email_address) FROM tg_user
