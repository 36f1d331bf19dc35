WITH stripped AS (
    SELECT user_id, display_name, regexp_replace(display_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name
    FROM tg_user
    WHERE display_name IS NOT NULL
)
SELECT user_id, regexp_extract(name, '^[\pL\pM.''’-]*') AS firstname,
       regexp_replace(name[length(firstname) + 1:], '^[\pZ\t-\r\x85]+', '') AS lastname,
       firstname <> regexp_extract(display_name, '^[A-Za-z.-]*') AS differs
FROM stripped
