-- uses: matched_edits
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, title, kind, entity_name) AS INTEGER) AS place,
       title, kind, entity_name, count(*) AS n_matches
FROM matched_edits GROUP BY title, kind, entity_name
QUALIFY place <= 15
