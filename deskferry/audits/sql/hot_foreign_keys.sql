SELECT column_name, key_value, count(*) AS count_estimate
FROM (UNPIVOT job ON sweep_id, logger_id, assignee_id INTO NAME column_name VALUE key_value)
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM job)
