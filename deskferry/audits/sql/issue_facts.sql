-- uses: target_issues, target_journals, target_statuses
SELECT issue.*, status.is_closed IS DISTINCT FROM 't' AS is_open, journalized_id IS NOT NULL AS has_journal
FROM target_issues issue
JOIN target_statuses status ON status.id = issue.status_id
LEFT JOIN target_journals ON journalized_id = issue.id
