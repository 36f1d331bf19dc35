-- uses: live_target_rows, target_issues, target_journals
WITH highest AS (
    SELECT (SELECT coalesce(max(id), 0) FROM live_projects) AS last_project,
           (SELECT coalesce(max(id), 0) FROM live_issues) AS last_issue
)
SELECT live_target_rows.* FROM live_target_rows, highest WHERE table_name <> 'issues' OR id <= last_issue
UNION ALL BY NAME
SELECT 'issues' AS table_name, last_issue + issue.id AS id, last_project + issue.project_id AS project_id, subject,
       2 * last_issue + issue.lft AS lft, 2 * last_issue + issue.rgt AS rgt,
       (SELECT count(*) FROM target_journals WHERE journalized_id = issue.id)
           + (SELECT count(*) FROM live_journals WHERE journalized_id = last_issue + issue.id) AS journal_count
FROM target_issues issue, highest
