WITH named AS (
    SELECT user_id, email_address,
           translate(trim(display_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM tg_user
    WHERE length(name) >= 8 AND name <> 'xxxxxxxx'
),
-- Names within one edit agree in what stands before and after some gap of at most one code point.
cuts AS (
    SELECT user_id, email_address, name, left(name, kept) AS head, name[kept + gap + 1:] AS tail
    FROM (SELECT *, unnest(range(length(name) + 1)) AS kept FROM named), (VALUES (0), (1)) gaps (gap)
)
SELECT DISTINCT one.user_id, other.user_id AS other_user_id, (one.name <> other.name)::BIGINT AS distance
FROM cuts one JOIN cuts other USING (head, tail)
WHERE one.user_id < other.user_id AND (one.email_address = other.email_address) IS NOT TRUE
