-- uses: pages_by_name, resolve_articles
SELECT kind, entity_id, n.page_title AS page_by_name, CASE WHEN resolved THEN r.page_title END AS page_by_id,
       CASE WHEN page_by_name IS NULL AND page_by_id IS NULL THEN 'neither' WHEN page_by_id IS NULL THEN 'name_only'
            WHEN page_by_name IS NULL THEN 'id_only' WHEN page_by_name = page_by_id THEN 'same'
                ELSE 'different' END AS outcome
FROM entity_dictionary LEFT JOIN pages_by_name n USING (kind, entity_id) LEFT JOIN resolve_articles r USING (entity_id)
