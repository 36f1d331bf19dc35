-- uses: issue_facts, resolutions
SELECT job_id, if(job_id IN (SELECT job_id FROM issue_facts), 'no_marker', 'job_dropped') AS cause, resolution
FROM resolutions
WHERE job_id NOT IN (SELECT job_id FROM issue_facts WHERE has_journal)
