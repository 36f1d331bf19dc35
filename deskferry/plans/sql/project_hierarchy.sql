WITH upper_levels AS (
    SELECT 1::BIGINT AS id, 'Tickets' AS name, NULL::BIGINT AS parent_id, 0::BIGINT AS depth
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY id), name, 1, 1 FROM survey
)
SELECT * FROM upper_levels
UNION ALL
SELECT (SELECT count(*) FROM upper_levels) + row_number() OVER (ORDER BY sweep.id, parent.id),
       sweep.name, parent.id, parent.depth + 1
FROM sweep
JOIN survey ON survey.id = sweep.survey_id
JOIN upper_levels parent ON parent.name = survey.name
WHERE sweep.name <> 'n/a'
