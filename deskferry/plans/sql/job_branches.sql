SELECT id AS job_id,
       CASE WHEN status_id > 4 THEN if(closed IS NULL, 2, 1)
            WHEN resolution <> '' THEN if(closed IS NULL, 3, 4)
            ELSE 5 END::BIGINT AS branch,
       if(branch IN (1, 4), closed, created) AS updated_text
FROM job
WHERE status_id IS NOT NULL
