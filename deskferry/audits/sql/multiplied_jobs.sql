-- uses: remapped_keys
SELECT job_id, count(*) AS issue_count, count(DISTINCT tracker_id) AS trackers, count(DISTINCT project_id) AS projects,
       count(DISTINCT status_id) AS statuses, count(DISTINCT priority_id) AS priorities,
       count(DISTINCT author_id) AS authors, count(DISTINCT assigned_to_id) AS assignees
FROM remapped_keys
GROUP BY job_id
HAVING count(*) > 1
