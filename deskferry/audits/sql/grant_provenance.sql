-- uses: target_grants
WITH RECURSIVE chains AS (
    SELECT id AS grant_id, user_id, project_id, role_id, id AS direct_grant_id, user_id AS group_id, 0::BIGINT AS hops
    FROM target_grants
    WHERE inherited_from IS NULL
    UNION ALL
    SELECT heir.id, heir.user_id, heir.project_id, heir.role_id, direct_grant_id, group_id, hops + 1
    FROM chains JOIN target_grants heir ON heir.inherited_from = grant_id
)
SELECT * FROM chains
