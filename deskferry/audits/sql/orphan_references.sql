WITH orphans (reference, missing_id) AS (
    SELECT 'job.query_type_id', query_type_id FROM job ANTI JOIN query_type ON query_type.id = query_type_id
    UNION ALL SELECT 'job.sweep_id', sweep_id FROM job ANTI JOIN sweep ON sweep.id = sweep_id
    UNION ALL SELECT 'job.status_id', status_id FROM job ANTI JOIN job_status ON job_status.id = status_id
    UNION ALL SELECT 'job.severity_id', severity_id FROM job ANTI JOIN severity ON severity.id = severity_id
    UNION ALL SELECT 'job.logger_id', logger_id FROM job ANTI JOIN tg_user ON user_id = logger_id
    UNION ALL SELECT 'job.assignee_id', assignee_id FROM job ANTI JOIN tg_user ON user_id = assignee_id
    UNION ALL SELECT 'user_group.user_id', user_id FROM user_group ANTI JOIN tg_user USING (user_id)
    UNION ALL SELECT 'user_group.group_id', group_id FROM user_group ANTI JOIN tg_group USING (group_id)
    UNION ALL SELECT 'sweep.survey_id', survey_id FROM sweep ANTI JOIN survey ON survey.id = survey_id
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
