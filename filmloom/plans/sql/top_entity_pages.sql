-- uses: pages_by_name
-- What link_entities_by_name returns, but for the time of the lookup.
SELECT entity_id, kind, entity_name, CASE WHEN page_title IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       page_title, description, summary, source_url, revision, edited_at
FROM top_entities LEFT JOIN pages_by_name USING (kind, entity_id)
