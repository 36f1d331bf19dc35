-- uses: issue_texts, job_branches, remapped_keys
SELECT *, 2 * id - 1 AS lft, 2 * id AS rgt
FROM (
    SELECT row_number() OVER (
               ORDER BY branch, job_id, tracker_id, project_id, status_id, priority_id, author_id, assigned_to_id
           ) AS id,
           job_id, tracker_id, project_id, subject, description, status_id, assigned_to_id, priority_id, author_id,
           created_on, updated_on, start_date
    FROM remapped_keys JOIN job_branches USING (job_id) JOIN issue_texts USING (job_id)
)
