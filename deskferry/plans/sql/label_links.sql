SELECT user_id, email_address, group_id, group_name
FROM tg_user JOIN user_group USING (user_id) JOIN tg_group USING (group_id)
WHERE group_name IS NOT NULL
