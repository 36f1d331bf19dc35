-- uses: lineage_threads
SELECT job_id, thread_id, (rank() OVER (ORDER BY thread_id) - 1) * 10 // count(*) OVER () + 1 AS wave
FROM (SELECT id AS job_id, coalesce(thread_id, id) AS thread_id FROM job LEFT JOIN lineage_threads ON job_id = id)
