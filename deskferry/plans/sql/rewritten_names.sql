-- uses: name_changes
SELECT source_table, id, old_name, new_name, rules
FROM (SELECT 'survey' AS source_table, id, name FROM survey UNION ALL SELECT 'sweep', id, name FROM sweep)
JOIN name_changes ON old_name = name
WHERE rules <> ''
