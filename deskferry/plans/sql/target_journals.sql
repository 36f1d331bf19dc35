-- uses: resolutions, target_issues
SELECT id AS journalized_id, 'Issue' AS journalized_type, author_id AS user_id, resolution AS notes,
       updated_on AS created_on
FROM target_issues JOIN resolutions USING (job_id)
WHERE description IS NOT NULL
