-- uses: current_jobs
WITH sides AS (
    SELECT id, was, became
    FROM (SELECT id, to_json(job) AS was FROM job)
    FULL JOIN (SELECT id, to_json(current_jobs) AS became FROM current_jobs) USING (id)
)
SELECT id AS job_id,
       CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       CASE WHEN difference = 'changed' THEN coalesce(array_to_string(
           [field FOR field IN json_keys(was) IF (was ->> field) IS DISTINCT FROM (became ->> field)], ','
       ), '') END AS changed_columns
FROM sides
WHERE changed_columns IS DISTINCT FROM ''
