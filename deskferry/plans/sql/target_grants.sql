-- uses: direct_grants, grants_from_groups, project_hierarchy, target_members
WITH RECURSIVE handed_down AS (
    SELECT *, 1::BIGINT AS project_id, max(id) OVER () AS last_id
    FROM (FROM direct_grants UNION ALL FROM grants_from_groups)
    UNION ALL
    SELECT last_id + row_number() OVER (ORDER BY member.id, role_id, above.id),
           member.id, role_id, above.id, member.user_id, member.project_id, last_id + count(*) OVER ()
    FROM handed_down above
    JOIN project_hierarchy child ON child.parent_id = above.project_id
    JOIN target_members member ON member.project_id = child.id AND member.user_id = above.user_id
)
SELECT * EXCLUDE (last_id) FROM handed_down
