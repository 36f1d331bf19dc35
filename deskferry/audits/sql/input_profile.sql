WITH records AS (
    SELECT 'job' AS table_name, to_json(r) AS record FROM job r
    UNION ALL SELECT 'query_type', to_json(r) FROM query_type r
    UNION ALL SELECT 'job_status', to_json(r) FROM job_status r
    UNION ALL SELECT 'severity', to_json(r) FROM severity r
    UNION ALL SELECT 'survey', to_json(r) FROM survey r
    UNION ALL SELECT 'sweep', to_json(r) FROM sweep r
    UNION ALL SELECT 'tg_user', to_json(r) FROM tg_user r
    UNION ALL SELECT 'tg_group', to_json(r) FROM tg_group r
    UNION ALL SELECT 'user_group', to_json(r) FROM user_group r
    UNION ALL SELECT 'target_base', to_json(r) FROM target_base r
),
cells AS (
    SELECT table_name, column_name, data_type, record IS NOT NULL AS is_row, record ->> column_name AS cell
    FROM information_schema.columns LEFT JOIN records USING (table_name)
    WHERE table_name IN ('job', 'query_type', 'job_status', 'severity', 'survey', 'sweep', 'tg_user', 'tg_group',
                         'user_group', 'target_base')
)
SELECT table_name, column_name, count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND cell IS NULL) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, max(length(cell)) FILTER (data_type = 'VARCHAR') AS max_length
FROM cells
GROUP BY ALL
