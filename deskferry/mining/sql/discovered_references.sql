WITH cells AS (
    SELECT table_name, column_name, json_type(value) = 'VARCHAR' AS is_text, value::VARCHAR AS value, count(*) AS uses
    FROM (
        SELECT 'job' AS table_name, to_json(job) AS fields FROM job
        UNION ALL SELECT 'query_type', to_json(query_type) FROM query_type
        UNION ALL SELECT 'job_status', to_json(job_status) FROM job_status
        UNION ALL SELECT 'severity', to_json(severity) FROM severity
        UNION ALL SELECT 'survey', to_json(survey) FROM survey
        UNION ALL SELECT 'sweep', to_json(sweep) FROM sweep
        UNION ALL SELECT 'tg_user', to_json(tg_user) FROM tg_user
        UNION ALL SELECT 'tg_group', to_json(tg_group) FROM tg_group
        UNION ALL SELECT 'user_group', to_json(user_group) FROM user_group
    ), (SELECT unnest(json_keys(fields)) AS column_name, unnest(json_extract(fields, '$.*')) AS value)
    WHERE json_type(value) <> 'NULL'
    GROUP BY ALL
),
sized AS (
    SELECT *, count(*) OVER whole AS all_values, sum(uses) OVER whole AS all_rows
    FROM cells
    WINDOW whole AS (PARTITION BY table_name, column_name)
),
candidates AS (
    SELECT own.table_name, own.column_name, other.table_name AS referenced_table, other.column_name AS referenced_column,
           own.all_rows::BIGINT AS filled_rows, (own.all_rows - sum(own.uses))::BIGINT AS dangling_rows,
           count(*) AS used_keys, other.all_values AS all_keys
    FROM sized own JOIN sized other USING (is_text, value)
    WHERE other.all_values = other.all_rows AND (own.table_name, own.column_name) <> (other.table_name, other.column_name)
    GROUP BY 1, 2, 3, 4, own.all_rows, other.all_values
)
SELECT *, rank() OVER (
           PARTITION BY table_name, column_name ORDER BY (filled_rows - dangling_rows) * (used_keys / all_keys) DESC
       ) = 1 AS best
FROM candidates
WHERE 10 * dangling_rows <= filled_rows
