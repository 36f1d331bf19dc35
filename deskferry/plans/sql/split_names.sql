SELECT user_id, display_name, regexp_extract(display_name, '^[A-Za-z.-]*') AS firstname,
       trim(display_name[length(firstname) + 1:], ' ') AS lastname
FROM tg_user
