-- uses: group_links, target_members, target_projects, target_users
SELECT DISTINCT member.id AS member_id, member.user_id, principal.type AS user_type, link.group_id, project_id,
       project.name AS project_name, project.parent_id AS parent_project_id
FROM target_members member
JOIN target_users principal ON principal.id = member.user_id
JOIN target_projects project ON project.id = project_id
LEFT JOIN group_links link ON link.user_id = member.user_id
