-- uses: frequent_label_sets
WITH sets AS (SELECT string_split(group_ids, ',')::BIGINT[] AS ids, * FROM frequent_label_sets),
labelled AS (
    SELECT count(DISTINCT user_id) AS accounts
    FROM tg_user JOIN user_group USING (user_id) JOIN tg_group USING (group_id)
    WHERE group_name IS NOT NULL
)
SELECT given.group_ids, implied.ids[1] AS implied_id, implied.labels AS implied_label, whole.support,
       given.support - whole.support AS exceptions, whole.support / given.support AS confidence,
       whole.support / given.support / (implied.support / accounts) AS lift
FROM sets whole, sets given, sets implied, labelled
WHERE len(implied.ids) = 1 AND list_sort(given.ids || implied.ids) = whole.ids AND 2 * whole.support >= given.support
