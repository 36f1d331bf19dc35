-- uses: real_accounts, split_names
SELECT *, CASE WHEN firstname = '' THEN 'no_firstname'
               WHEN lastname = '' THEN 'no_lastname'
               WHEN display_name[length(firstname) + 1] <> ' ' THEN 'split_inside_word'
               WHEN lastname LIKE '% %' THEN 'several_words' END AS problem
FROM split_names SEMI JOIN real_accounts USING (user_id)
WHERE problem IS NOT NULL
