SELECT * FROM tg_user WHERE regexp_matches(email_address, '@[Ii][Oo][Ee]')
