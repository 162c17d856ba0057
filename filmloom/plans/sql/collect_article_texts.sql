-- uses: entity_texts, select_people
SELECT 'film' AS kind, article, plot AS page_text, source_url, retrieved_at
FROM select_films JOIN entity_texts ON entity_id = tconst WHERE article IS NOT NULL
UNION
SELECT 'person', article, intro, source_url, retrieved_at
FROM select_people JOIN entity_texts ON entity_id = nconst WHERE article IS NOT NULL
