-- uses: key_matches, readable_times
-- Every version of a job as one issue. The version in the snapshot has no change_id.
WITH versions AS (
    SELECT NULL::BIGINT AS change_id, id AS job_id, * EXCLUDE (id) FROM job
    UNION BY NAME
    SELECT * EXCLUDE (changed_at, op) FROM job_change
)
SELECT change_id, job_id, tracker.lowest AS tracker_id, project.lowest AS project_id, topic AS subject,
       format('{} (Tickets id : {})', coalesce(description, ''), job_id) AS description,
       status.lowest AS status_id, assignee.lowest AS assigned_to_id, priority.lowest AS priority_id,
       author.lowest AS author_id,
       opening.moment AS created_on,
       if(closed IS NOT NULL AND (versions.status_id > 4 OR resolution <> ''), closing.moment,
           opening.moment) AS updated_on,
       created AS start_date,
       tracker.matches * project.matches * status.matches * priority.matches * author.matches * assignee.matches
           IS DISTINCT FROM 1 AS needs_review
FROM versions
LEFT JOIN key_matches tracker ON tracker.kind = 'tracker' AND tracker.old_id = query_type_id
LEFT JOIN key_matches project ON project.kind = 'project' AND project.old_id = sweep_id
LEFT JOIN key_matches status ON status.kind = 'status' AND status.old_id = versions.status_id
LEFT JOIN key_matches priority ON priority.kind = 'priority' AND priority.old_id = severity_id
LEFT JOIN key_matches author ON author.kind = 'person' AND author.old_id = logger_id
LEFT JOIN key_matches assignee ON assignee.kind = 'person' AND assignee.old_id = assignee_id
LEFT JOIN readable_times opening ON opening.text = created
LEFT JOIN readable_times closing ON closing.text = closed
