-- uses: mapped_job_versions
SELECT row_number() OVER (ORDER BY job_id) AS id, * EXCLUDE (change_id) FROM mapped_job_versions WHERE change_id IS NULL
