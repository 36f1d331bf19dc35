-- uses: access_groups, group_links
SELECT DISTINCT ON (user_id) user_id, group_id, group_name
FROM group_links JOIN access_groups USING (group_id)
ORDER BY list_position(
    ['Tickets-admin', 'Tickets-managers', 'Tickets-fixers', 'Tickets-clients-ioe', 'Tickets-clients-ext'], group_name
)
