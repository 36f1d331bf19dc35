-- uses: migration_waves, resolutions, target_grants, target_issues, target_journals, target_members, target_projects
WITH highest AS (
    SELECT (SELECT coalesce(max(id), 0) FROM live_projects) AS last_project,
           (SELECT coalesce(max(greatest(lft, rgt)), 0) FROM live_projects) AS last_bound,
           (SELECT coalesce(max(id), 0) FROM live_access WHERE target_table = 'members') AS last_member,
           (SELECT coalesce(max(id), 0) FROM live_access WHERE target_table = 'member_roles') AS last_grant,
           (SELECT coalesce(max(id), 0) FROM live_issues) AS last_issue
),
all_issues AS (
    SELECT id, project_id, subject, (job_id IS NOT NULL)::BIGINT AS new_notes
    FROM live_issues LEFT JOIN resolutions ON job_id = try_cast(regexp_extract(description, ' (\d+)\)$', 1) AS BIGINT)
    UNION ALL
    SELECT last_issue + row_number() OVER (ORDER BY wave > 1, id), last_project + project_id, subject,
           (SELECT count(*) FROM target_journals WHERE journalized_id = id)
    FROM target_issues JOIN migration_waves USING (job_id), highest
),
listed AS (
    SELECT 'projects' AS table_name, id, parent_id, lft, rgt FROM live_projects
    UNION ALL
    SELECT 'projects', last_project + id, last_project + parent_id, last_bound + lft, last_bound + rgt
    FROM target_projects, highest
    UNION ALL BY NAME
    SELECT target_table AS table_name, * EXCLUDE (target_table) FROM live_access
    UNION ALL BY NAME
    SELECT 'members' AS table_name, last_member + id AS id, user_id, last_project + project_id AS project_id
    FROM target_members, highest
    UNION ALL BY NAME
    SELECT 'member_roles' AS table_name, last_grant + id AS id, last_member + member_id AS member_id, role_id,
           last_grant + inherited_from AS inherited_from
    FROM target_grants, highest
    UNION ALL BY NAME
    SELECT 'issues' AS table_name, id, project_id, subject, 2 * id - 1 AS lft, 2 * id AS rgt,
           new_notes + (SELECT count(*) FROM live_journals WHERE journalized_id = id) AS journal_count
    FROM all_issues
)
SELECT table_name, id, parent_id, project_id, user_id, member_id, role_id, inherited_from, subject, lft, rgt,
       journal_count
FROM listed
