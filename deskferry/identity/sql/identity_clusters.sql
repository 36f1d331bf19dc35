WITH RECURSIVE keyed AS (
    SELECT user_id, kind,
           nullif(translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS folded
    FROM (UNPIVOT tg_user ON email_address, user_name INTO NAME kind VALUE text)
),
links AS (SELECT one.user_id AS one_id, other.user_id AS other_id FROM keyed one JOIN keyed other USING (kind, folded)),
reached AS (
    SELECT user_id, user_id AS found FROM tg_user
    UNION
    SELECT user_id, other_id FROM reached JOIN links ON one_id = found
)
SELECT user_id, min(found) AS person_id, count(*) AS account_count FROM reached GROUP BY user_id
