-- uses: access_groups, target_members, target_roles
SELECT row_number() OVER (ORDER BY role_name = 'Fixer', member.id, granted.id) AS id,
       member.id AS member_id, granted.id AS role_id, NULL::BIGINT AS inherited_from, user_id
FROM target_members member
JOIN access_groups ON group_id = user_id
JOIN target_roles granted ON granted.name = role_name
WHERE project_id = 1
