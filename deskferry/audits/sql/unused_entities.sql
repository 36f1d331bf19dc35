SELECT 'query_type' AS source_table, id, name FROM query_type ANTI JOIN job ON query_type_id = query_type.id
UNION ALL SELECT 'job_status', id, name FROM job_status ANTI JOIN job ON status_id = job_status.id
UNION ALL SELECT 'severity', id, name FROM severity ANTI JOIN job ON severity_id = severity.id
UNION ALL SELECT 'sweep', id, name FROM sweep ANTI JOIN job ON sweep_id = sweep.id
UNION ALL SELECT 'tg_user', user_id, display_name
FROM tg_user ANTI JOIN (SELECT unnest([logger_id, assignee_id]) AS user_id FROM job) USING (user_id)
UNION ALL SELECT 'survey', id, name
FROM survey ANTI JOIN (SELECT survey_id FROM sweep JOIN job ON sweep_id = sweep.id) ON survey_id = survey.id
