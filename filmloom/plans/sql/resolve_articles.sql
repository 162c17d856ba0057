-- uses: current_pages
SELECT entity_id, article, coalesce(second.alias_of, first.alias_of, article) AS page_title,
       CASE WHEN second.alias_of IS NOT NULL THEN 2 WHEN first.alias_of IS NOT NULL THEN 1
           WHEN article IS NOT NULL THEN 0 END AS hops,
       reached.title IS NOT NULL AND reached.alias_of IS NULL AS resolved,
       'https://en.wiki.example/wiki/' || replace(url_encode(replace(page_title, ' ', '_')), '%2F', '/') AS source_url
FROM (SELECT * FROM article_links QUALIFY link_id = max(link_id) OVER (PARTITION BY entity_id))
LEFT JOIN current_pages first ON first.title = article
LEFT JOIN current_pages second ON second.title = first.alias_of
LEFT JOIN current_pages reached ON reached.title = coalesce(second.alias_of, first.alias_of, article)
