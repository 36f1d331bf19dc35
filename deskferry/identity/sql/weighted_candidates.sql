-- uses: people_crosswalk, split_names, target_users
-- The pairs among which the one-to-one matching of accounts chooses.
SELECT old_id, new_id,
       1 + if(user_name <> '' AND user_name = login, 2, 0)
         + if(own.firstname = person.firstname AND own.lastname = person.lastname, 1, 0) AS weight
FROM people_crosswalk
JOIN tg_user ON tg_user.user_id = old_id
JOIN split_names own ON own.user_id = old_id
JOIN target_users person ON person.id = new_id
