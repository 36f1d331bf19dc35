-- uses: direct_grants, group_links, target_members
SELECT (SELECT count(*) FROM direct_grants) + row_number() OVER (ORDER BY member.id, role_id, direct.id) AS id,
       member.id AS member_id, role_id, direct.id AS inherited_from, member.user_id
FROM target_members member
JOIN (SELECT DISTINCT * FROM group_links) link ON link.user_id = member.user_id
JOIN direct_grants direct ON direct.user_id = link.group_id
WHERE project_id = 1
