-- uses: readable_times
SELECT id AS job_id, opening.moment AS created_on, closing.moment AS closed_on,
       (created IS NOT NULL AND created_on IS NULL)::BIGINT
           + (closed IS NOT NULL AND closed_on IS NULL)::BIGINT AS unreadable
FROM job
LEFT JOIN readable_times opening ON opening.text = created
LEFT JOIN readable_times closing ON closing.text = closed
