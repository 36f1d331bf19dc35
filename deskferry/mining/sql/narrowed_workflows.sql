-- uses: judged_workflows
SELECT * EXCLUDE (jobs, reason) FROM judged_workflows WHERE reason IS NOT NULL
