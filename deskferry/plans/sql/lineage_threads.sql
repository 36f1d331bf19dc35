-- uses: citations
WITH RECURSIVE links AS (
    SELECT unnest([job_id, cited_id]) AS one, unnest([cited_id, job_id]) AS other
    FROM citations WHERE job_id <> cited_id
),
reached AS (
    SELECT one AS job_id, one AS found FROM links
    UNION
    SELECT job_id, other FROM reached JOIN links ON one = found
)
SELECT job_id, min(found) AS thread_id, count(*) AS job_count FROM reached GROUP BY job_id
