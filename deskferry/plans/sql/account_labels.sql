-- uses: label_links
SELECT *, count(*) AS links FROM label_links GROUP BY ALL
