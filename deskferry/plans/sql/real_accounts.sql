SELECT * FROM tg_user WHERE display_name NOT IN ('demo', 'xxxxxxxx')
