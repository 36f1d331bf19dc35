-- uses: name_changes
SELECT id AS sweep_id, new_name AS name, new_name AS identifier
FROM sweep LEFT JOIN name_changes ON old_name = sweep.name
