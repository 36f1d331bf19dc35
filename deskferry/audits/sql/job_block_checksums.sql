WITH texts AS (
    SELECT id, array_to_string([
        coalesce(strlen(cell) || ':' || cell, '-')
        FOR cell IN [id::TEXT, topic, description, query_type_id::TEXT, sweep_id::TEXT, status_id::TEXT,
                     severity_id::TEXT, logger_id::TEXT, assignee_id::TEXT, created, closed, resolution]
    ], '|') AS text
    FROM job
)
SELECT ((id::HUGEINT - (id % 1000 + 1000) % 1000) // 1000)::BIGINT AS block, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id, sum(('0x' || md5(text)[:8])::BIGINT)::BIGINT AS checksum
FROM texts
GROUP BY block
