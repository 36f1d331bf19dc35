-- uses: issue_facts, target_members, target_users
SELECT assigned_to_id AS user_id, mail, count(*) AS open_issues, count(DISTINCT issue.project_id) AS project_count,
       min(created_on) AS oldest_created_on
FROM issue_facts issue
JOIN target_users ON target_users.id = assigned_to_id
ANTI JOIN target_members member ON member.user_id = assigned_to_id AND member.project_id = issue.project_id
WHERE is_open
GROUP BY assigned_to_id, mail
