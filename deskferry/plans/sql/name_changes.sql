WITH staged AS (
    SELECT name AS old_name,
           if(name = 'n/a', 'Tickets - General', name) AS after_placeholder,
           regexp_matches(after_placeholder, '^[Gg][Ee][Nn][Ee][Rr][Aa][Ll],') AS is_general,
           if(is_general, after_placeholder[10:] || ' - General', after_placeholder) AS after_general
    FROM (SELECT name FROM survey UNION SELECT name FROM sweep UNION SELECT 'Tickets')
)
SELECT old_name, replace(after_general, '/', '-') AS new_name,
       concat_ws(',', if(old_name = 'n/a', 'placeholder', NULL), if(is_general, 'general', NULL),
                 if(contains(after_general, '/'), 'slash', NULL)) AS rules
FROM staged
