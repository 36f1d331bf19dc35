-- uses: issue_facts
SELECT survey.id AS survey_id, survey.name AS survey_name, count(DISTINCT job.id) AS source_jobs,
       count(DISTINCT job_id) AS migrated_jobs, count(job.id) FILTER (job_id IS NULL) AS dropped_jobs,
       count(issue.id) AS issue_count, count(*) FILTER (has_journal) AS journal_count
FROM job
LEFT JOIN issue_facts issue ON job_id = job.id
LEFT JOIN sweep ON sweep.id = sweep_id
FULL JOIN survey ON survey.id = sweep.survey_id
GROUP BY survey.id, survey.name
