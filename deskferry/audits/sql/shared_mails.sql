WITH accounts AS (
    SELECT *, translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT user_id, email_address AS spelling FROM tg_user
          UNION ALL SELECT NULL, mail FROM target_base WHERE target_table = 'users')
),
job_counts AS (
    SELECT address, count(DISTINCT id) AS jobs
    FROM accounts JOIN (SELECT id, unnest([logger_id, assignee_id]) AS user_id FROM job) USING (user_id)
    GROUP BY address
)
SELECT address, count(user_id) AS source_accounts, count(*) - count(user_id) AS target_accounts,
       count(DISTINCT spelling) AS spellings, coalesce(max(jobs), 0) AS job_count
FROM accounts LEFT JOIN job_counts USING (address)
WHERE address <> ''
GROUP BY address
HAVING count(*) > 1
