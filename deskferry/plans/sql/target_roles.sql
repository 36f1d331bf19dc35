WITH preset AS (SELECT * FROM target_base WHERE target_table = 'roles')
SELECT id, name, position + 2 * (position > 3)::INT AS position, permissions, assignable FROM preset
UNION ALL
SELECT (SELECT max(id) FROM preset) + row_number() OVER (ORDER BY added.position, preset.id),
       added.name, added.position, preset.permissions, 't'
FROM (VALUES ('Fixer', 4), ('Client', 5)) added (name, position)
JOIN preset ON preset.name = 'Anonymous'
