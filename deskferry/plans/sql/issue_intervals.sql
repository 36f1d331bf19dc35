-- uses: target_issues
SELECT id, job_id, lft, rgt FROM target_issues
