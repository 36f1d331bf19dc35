WITH roles AS (FROM target_base WHERE target_table = 'roles')
SELECT (SELECT max(id) FROM roles) + row_number() OVER (ORDER BY added.position, roles.id) AS id,
       roles.id AS template_id, added.name, added.position::BIGINT AS position, permissions, 't' AS assignable
FROM roles, (VALUES ('Fixer', 4), ('Client', 5)) added (name, position)
WHERE roles.name = 'Anonymous'
