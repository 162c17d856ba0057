SELECT entity_id, article, link_id, count(*) OVER (PARTITION BY entity_id) AS n_answers
FROM article_links
QUALIFY link_id = max(link_id) OVER (PARTITION BY entity_id)
