-- uses: current_jobs, lossless_issues, mapped_job_versions
WITH mapped AS (
    SELECT version.* EXCLUDE (change_id)
    FROM current_jobs JOIN mapped_job_versions version ON job_id = id AND change_id IS NOT DISTINCT FROM last_change_id
),
unchanged AS (FROM mapped INTERSECT SELECT * EXCLUDE (id) FROM lossless_issues)
SELECT coalesce(id, (SELECT count(*) FROM job) + row_number() OVER (PARTITION BY id ORDER BY job_id)) AS id, mapped.*,
       CASE WHEN earlier.id IS NULL THEN 'inserted'
            WHEN job_id IN (SELECT job_id FROM unchanged) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM mapped LEFT JOIN (SELECT id, job_id FROM lossless_issues) earlier USING (job_id)
