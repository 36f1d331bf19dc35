SELECT id AS job_id, description || format(' (Tickets id : {})', id) AS marked FROM job
