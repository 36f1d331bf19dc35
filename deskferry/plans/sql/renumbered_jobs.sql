SELECT id AS old_id, max(id) OVER () + row_number() OVER (ORDER BY created NULLS FIRST, id) AS new_id FROM job
