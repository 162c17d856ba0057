-- uses: matched_edits, resolve_articles
WITH edited AS (SELECT title, count(*) AS n_edits FROM published_changes WHERE epoch_seconds IS NOT NULL GROUP BY 1),
links AS (SELECT entity_id, page_title AS linked_page FROM resolve_articles WHERE resolved),
ties AS (
    FROM (SELECT DISTINCT title, entity_id, true AS by_name FROM matched_edits)
    FULL JOIN (SELECT linked_page AS title, entity_id, true AS by_id FROM links) USING (title, entity_id)
)
SELECT title, entity_id, n_edits, linked_page,
       CASE WHEN by_name AND by_id THEN 'confirmed'
           WHEN by_name AND linked_page IS NULL THEN 'unverified'
           WHEN by_name THEN 'other_page'
           WHEN entity_id IN (SELECT entity_id FROM entity_dictionary) THEN 'missed'
           ELSE 'not_in_dictionary' END AS verdict
FROM ties JOIN edited USING (title) LEFT JOIN links USING (entity_id)
