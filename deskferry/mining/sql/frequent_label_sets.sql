WITH RECURSIVE held AS (
    SELECT DISTINCT user_id, group_id, group_name
    FROM tg_user JOIN user_group USING (user_id) JOIN tg_group USING (group_id)
    WHERE group_name IS NOT NULL
),
subsets AS (
    SELECT user_id, [group_id] AS ids, [group_name] AS names FROM held
    UNION ALL
    SELECT user_id, ids || [group_id], names || [group_name]
    FROM subsets JOIN held USING (user_id)
    WHERE group_id > ids[-1]
)
SELECT array_to_string(ids, ',') AS group_ids, array_to_string(names, ',') AS labels, len(ids) AS label_count,
       count(*) AS support, count(*) FILTER (all_labels = len(ids)) AS exact_support,
       names = ['client'] OR list_contains(names, 'admin') OR if(
           regexp_matches(array_to_string(names, ','), '[Ll][Oo][Gg][Gg][Ee][Rr]'),
           NOT regexp_matches(array_to_string(names, ','), '[Aa][Dd][Mm][Ii][Nn]'),
           regexp_matches(array_to_string(names, ','), '[Aa][Ss][Ss][Ii][Gg][Nn][Ee][Ee]')
       ) AS covered
FROM subsets JOIN (SELECT user_id, count(*) AS all_labels FROM held GROUP BY user_id) USING (user_id)
GROUP BY ids, names
HAVING count(*) >= 2
