-- uses: label_links
SELECT user_id, string_agg(group_name, ',' ORDER BY group_name) AS labels, count(*) AS label_count
FROM label_links
GROUP BY user_id
