-- uses: sound_projects
WITH RECURSIVE held AS (
    SELECT DISTINCT id AS project_id, given.user_id, given.role_id, id AS origin_id, 0::BIGINT AS hops,
           NULL::BIGINT AS from_project_id
    FROM (SELECT id, unnest(direct_grants) AS given FROM project_tree SEMI JOIN sound_projects USING (id))
    WHERE given.user_id IS NOT NULL AND given.role_id IS NOT NULL
    UNION ALL
    SELECT id, user_id, role_id, origin_id, hops + 1, parent_id
    FROM held JOIN project_tree ON parent_id = project_id AND inherit_members = 't'
)
SELECT * FROM held
