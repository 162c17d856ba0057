-- uses: entity_texts, select_films
SELECT select_films.*, plot_clean AS synopsis, source_url, retrieved_at,
       CASE WHEN entity_id IS NULL THEN 'not looked up yet' WHEN article IS NULL THEN 'no English Wikipedia article'
            WHEN synopsis IS NULL THEN 'article found but no Plot section' END AS note
FROM select_films LEFT JOIN entity_texts ON entity_id = tconst
