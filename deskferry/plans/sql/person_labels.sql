-- uses: label_lists
SELECT * FROM label_lists WHERE label_lists.labels <> 'client'
