SELECT id AS job_id, resolution FROM job WHERE resolution <> ''
