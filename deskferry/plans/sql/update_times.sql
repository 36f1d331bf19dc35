-- uses: job_branches, readable_times
SELECT job_id, if(branch IN (1, 4), 'closed', 'created') AS dated_by, moment AS updated_on
FROM job_branches LEFT JOIN readable_times ON text = updated_text
