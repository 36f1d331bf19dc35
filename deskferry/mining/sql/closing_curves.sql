-- uses: job_ages
WITH steps AS (
    SELECT severity_id, age_seconds,
           sum(count(*)) OVER (PARTITION BY severity_id ORDER BY age_seconds DESC)::BIGINT AS at_risk,
           count(*) FILTER (is_closed) AS closed_jobs, count(*) FILTER (NOT is_closed) AS open_jobs
    FROM job_ages
    GROUP BY severity_id, age_seconds
)
SELECT *, product(1 - closed_jobs / at_risk) OVER (PARTITION BY severity_id ORDER BY age_seconds) AS open_share
FROM steps
